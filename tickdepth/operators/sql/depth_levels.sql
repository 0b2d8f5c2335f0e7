SELECT b.row_id, b.snap_idx, b.side, b.future_strike, CAST(g AS INTEGER) AS level,
       'Level ' || CAST(g AS VARCHAR) AS level_label, b.mbo[g] AS size
FROM sbook b, range(1, 15) r(g) WHERE b.side IN ('Ask', 'Bid')
