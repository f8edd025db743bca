WITH members AS (
    FROM paired_readings JOIN network_regions USING (regionid) WHERE rrp IS NOT NULL AND totaldemand IS NOT NULL
)
SELECT own.regionid, own.settlementdate, own.network, own.rrp, own.totaldemand, count(peer.regionid) AS n_peers,
       avg(peer.rrp) AS peer_mean_rrp, max(peer.rrp) AS peer_max_rrp, sum(peer.totaldemand) AS peer_demand,
       CAST(1 + count(*) FILTER (peer.rrp > own.rrp) AS INTEGER) AS price_rank
FROM members own LEFT JOIN members peer
  ON own.network = peer.network AND own.settlementdate = peer.settlementdate AND own.regionid <> peer.regionid
GROUP BY ALL
