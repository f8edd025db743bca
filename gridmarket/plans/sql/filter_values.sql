SELECT * FROM dispatch_regionsum WHERE regionid IN ('NSW1', 'QLD1', 'VIC1', 'SA1', 'TAS1')
