SELECT CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT ts) AS BIGINT) AS n_snapshots,
       CAST(count(DISTINCT future_strike) AS BIGINT) AS n_strikes,
       min(future_strike) AS min_strike, max(future_strike) AS max_strike,
       printf('%.2f', arg_min_null(current_es_price, row_id) / 100.0) AS es_price,
       printf('%.2f', arg_min_null(spx_price, row_id)) AS spx_price
FROM book
