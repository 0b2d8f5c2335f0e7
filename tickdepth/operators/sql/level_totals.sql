SELECT b.snap_idx, b.side, CAST(g AS INTEGER) AS level, sum(b.mbo[g]) AS total_size,
       CAST(count(*) AS BIGINT) AS n_rows
FROM sbook b, range(1, 15) r(g) WHERE b.side IN ('Ask', 'Bid') GROUP BY b.snap_idx, b.side, g
