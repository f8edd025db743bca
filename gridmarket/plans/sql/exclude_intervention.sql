SELECT * FROM dispatch_price WHERE intervention = 0
