SELECT CAST(0 AS BIGINT) AS snap_idx, 'Ask' AS side,
       coalesce(list(future_strike ORDER BY future_strike, row_id), []::DOUBLE[]) AS strikes,
       list_transform(range(1, 15), lambda g: coalesce(list(mbo ORDER BY future_strike, row_id), [])
                      .list_transform(lambda m: m[g])) AS matrix
FROM sbook WHERE snap_idx = 0 AND side = 'Ask'
