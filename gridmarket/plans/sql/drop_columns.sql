SELECT * EXCLUDE (intervention) FROM dispatch_regionsum
