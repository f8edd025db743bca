SELECT settlementdate, regionid, rrp, totaldemand, rrp IS NOT NULL AND totaldemand IS NOT NULL AS is_matched
FROM paired_readings
