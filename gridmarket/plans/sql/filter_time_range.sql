SELECT * FROM dispatch_price WHERE settlementdate > TIMESTAMP '2025-01-01' AND settlementdate <= TIMESTAMP '2025-01-07'
