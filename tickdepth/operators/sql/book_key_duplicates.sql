SELECT ts, side, future_strike, CAST(count(*) AS BIGINT) AS n_rows,
       min(row_id) AS first_row_id, max(row_id) AS last_row_id,
       count(DISTINCT {'p': pull_stack, 'm': mbo}) > 1 AS differing
FROM book GROUP BY ts, side, future_strike HAVING count(*) > 1
