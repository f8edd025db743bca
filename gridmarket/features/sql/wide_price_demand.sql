SELECT settlementdate,
       max(rrp) FILTER (regionid = 'NSW1') AS rrp_nsw1,
       max(rrp) FILTER (regionid = 'QLD1') AS rrp_qld1,
       max(rrp) FILTER (regionid = 'VIC1') AS rrp_vic1,
       max(rrp) FILTER (regionid = 'SA1') AS rrp_sa1,
       max(rrp) FILTER (regionid = 'TAS1') AS rrp_tas1,
       max(totaldemand) FILTER (regionid = 'NSW1') AS demand_nsw1,
       max(totaldemand) FILTER (regionid = 'QLD1') AS demand_qld1,
       max(totaldemand) FILTER (regionid = 'VIC1') AS demand_vic1,
       max(totaldemand) FILTER (regionid = 'SA1') AS demand_sa1,
       max(totaldemand) FILTER (regionid = 'TAS1') AS demand_tas1
FROM paired_readings
WHERE regionid IN ('NSW1', 'QLD1', 'VIC1', 'SA1', 'TAS1')
GROUP BY ALL
