-- Shared prefix of every reference query: the book as ingest defines it.
-- DuckDB over the raw tables book_lines, capture_files and book_feed.
parsed AS (
  SELECT file_name, line_no, side, mbo_pulling_stacking AS flow_text,
         CASE WHEN regexp_full_match(timestamp, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?([+-][0-9]{2}:[0-9]{2}|Z)$')
              THEN try_cast(timestamp AS TIMESTAMPTZ) END AS ts,
         CASE WHEN regexp_full_match(future_strike, '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$')
              THEN try_cast(future_strike AS DOUBLE) END AS future_strike,
         CASE WHEN regexp_full_match(mbo_pulling_stacking, '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$')
              THEN try_cast(mbo_pulling_stacking AS DOUBLE) END AS pull_stack,
         CASE WHEN isnan(current_es_price) THEN NULL ELSE current_es_price END AS current_es_price,
         CASE WHEN isnan(spx_strike) THEN NULL ELSE spx_strike END AS spx_strike,
         CASE WHEN isnan(t) THEN NULL ELSE t END AS t,
         CASE WHEN isnan(spx_price) THEN NULL ELSE spx_price END AS spx_price,
         CASE WHEN isnan(call_delta) THEN NULL ELSE call_delta END AS call_delta,
         CASE WHEN isnan(put_delta) THEN NULL ELSE put_delta END AS put_delta,
         CASE WHEN isnan(call_gamma) THEN NULL ELSE call_gamma END AS call_gamma,
         CASE WHEN isnan(call_theta) THEN NULL ELSE call_theta END AS call_theta,
         CASE WHEN isnan(call_vega) THEN NULL ELSE call_vega END AS call_vega,
         CASE WHEN isnan(call_vanna) THEN NULL ELSE call_vanna END AS call_vanna,
         CASE WHEN isnan(call_vomma) THEN NULL ELSE call_vomma END AS call_vomma,
         CASE WHEN isnan(call_charm) THEN NULL ELSE call_charm END AS call_charm,
         CASE WHEN isnan(call_rho) THEN NULL ELSE call_rho END AS call_rho,
         [CASE WHEN regexp_full_match(mbo_1, '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN try_cast(mbo_1 AS DOUBLE) ELSE 0.0 END,
           CASE WHEN regexp_full_match(mbo_2, '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN try_cast(mbo_2 AS DOUBLE) ELSE 0.0 END,
           CASE WHEN regexp_full_match(mbo_3, '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN try_cast(mbo_3 AS DOUBLE) ELSE 0.0 END,
           CASE WHEN regexp_full_match(mbo_4, '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN try_cast(mbo_4 AS DOUBLE) ELSE 0.0 END,
           CASE WHEN regexp_full_match(mbo_5, '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN try_cast(mbo_5 AS DOUBLE) ELSE 0.0 END,
           CASE WHEN regexp_full_match(mbo_6, '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN try_cast(mbo_6 AS DOUBLE) ELSE 0.0 END,
           CASE WHEN regexp_full_match(mbo_7, '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN try_cast(mbo_7 AS DOUBLE) ELSE 0.0 END,
           CASE WHEN regexp_full_match(mbo_8, '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN try_cast(mbo_8 AS DOUBLE) ELSE 0.0 END,
           CASE WHEN regexp_full_match(mbo_9, '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN try_cast(mbo_9 AS DOUBLE) ELSE 0.0 END,
           CASE WHEN regexp_full_match(mbo_10, '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN try_cast(mbo_10 AS DOUBLE) ELSE 0.0 END,
           CASE WHEN regexp_full_match(mbo_11, '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN try_cast(mbo_11 AS DOUBLE) ELSE 0.0 END,
           CASE WHEN regexp_full_match(mbo_12, '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN try_cast(mbo_12 AS DOUBLE) ELSE 0.0 END,
           CASE WHEN regexp_full_match(mbo_13, '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN try_cast(mbo_13 AS DOUBLE) ELSE 0.0 END,
           CASE WHEN regexp_full_match(mbo_14, '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN try_cast(mbo_14 AS DOUBLE) ELSE 0.0 END] AS mbo
  FROM book_lines
),
classified AS (
  SELECT CAST(row_number() OVER (ORDER BY file_name, line_no) - 1 AS BIGINT) AS row_id, *,
         0.0 + mbo[1] + mbo[2] + mbo[3] + mbo[4] + mbo[5] + mbo[6] + mbo[7] + mbo[8] + mbo[9] + mbo[10] + mbo[11] + mbo[12] + mbo[13] + mbo[14] AS total_depth,
         CASE WHEN ts IS NULL THEN 'timestamp'
              WHEN future_strike IS NULL THEN 'future_strike'
              WHEN pull_stack IS NULL AND NOT (flow_text IS NULL OR flow_text IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', 'null', 'NULL', 'None', '#N/A', '<NA>')) THEN 'pull_stack'
         END AS reason
  FROM parsed
),
book AS (
  SELECT row_id, file_name, line_no, ts, side, future_strike, pull_stack, current_es_price, spx_strike, t,
         spx_price, call_delta, put_delta, call_gamma, call_theta, call_vega, call_vanna, call_vomma,
         call_charm, call_rho, mbo, total_depth
  FROM classified WHERE reason IS NULL
),
snapshots AS (
  SELECT CAST(row_number() OVER (ORDER BY ts) - 1 AS BIGINT) AS snap_idx, ts,
         CASE WHEN strftime(timezone('America/New_York', ts), '%f') = '000000'
              THEN ' ' || strftime(timezone('America/New_York', ts), '%H:%M:%S')
              ELSE strftime(timezone('America/New_York', ts), '%S.%f') END AS label,
         n_rows
  FROM (SELECT ts, CAST(count(*) AS BIGINT) AS n_rows FROM book GROUP BY ts)
),
sbook AS (SELECT b.*, s.snap_idx FROM book b JOIN snapshots s USING (ts)),
strikes AS (
  SELECT CAST(row_number() OVER (ORDER BY future_strike) - 1 AS BIGINT) AS strike_idx, future_strike, n_rows
  FROM (SELECT future_strike, CAST(count(*) AS BIGINT) AS n_rows FROM book GROUP BY future_strike)
),
frames AS (
  SELECT CAST(snap_idx // step AS BIGINT) AS frame, snap_idx, ts, label, step
  FROM snapshots, (SELECT CAST(greatest(1, count(*) // 80) AS BIGINT) AS step FROM snapshots)
  WHERE snap_idx % step = 0
),
cells AS (
  SELECT snap_idx, ts, future_strike,
         coalesce(arg_max_null(total_depth, CASE WHEN side IS DISTINCT FROM 'Ask' THEN row_id END), 0.0) AS bid_depth,
         coalesce(arg_max_null(total_depth, CASE WHEN side IS NOT DISTINCT FROM 'Ask' THEN row_id END), 0.0) AS ask_depth,
         CASE WHEN count(pull_stack) = count(*) THEN avg(pull_stack) END AS avg_pull_stack,
         CAST(count(*) AS BIGINT) AS n_rows
  FROM sbook GROUP BY snap_idx, ts, future_strike
),
dense AS (
  SELECT f.frame, f.snap_idx, k.strike_idx, k.future_strike,
         coalesce(c.bid_depth, 0.0) AS bid_depth, coalesce(c.ask_depth, 0.0) AS ask_depth,
         coalesce(c.bid_depth, 0.0) - coalesce(c.ask_depth, 0.0) AS imbalance,
         CASE WHEN c.n_rows IS NULL THEN 0.0 ELSE c.avg_pull_stack END AS avg_pull_stack
  FROM frames f CROSS JOIN strikes k
  LEFT JOIN cells c ON c.snap_idx = f.snap_idx AND c.future_strike = k.future_strike
),
option_groups AS (
  SELECT snap_idx, spx_strike,
         arg_min_null(call_delta, row_id) AS call_delta, arg_min_null(put_delta, row_id) AS put_delta,
         arg_min_null(call_gamma, row_id) AS call_gamma, arg_min_null(call_vega, row_id) AS call_vega,
         arg_min_null(call_theta, row_id) AS call_theta, arg_min_null(call_vanna, row_id) AS call_vanna,
         arg_min_null(call_vomma, row_id) AS call_vomma, arg_min_null(spx_price, row_id) AS first_spx_price
  FROM sbook GROUP BY snap_idx, spx_strike
),
snapshot_greeks AS (
  SELECT snap_idx,
         CAST(row_number() OVER (PARTITION BY snap_idx ORDER BY spx_strike ASC NULLS LAST) - 1 AS BIGINT) AS pos,
         spx_strike,
         first(first_spx_price) OVER (PARTITION BY snap_idx ORDER BY spx_strike ASC NULLS LAST
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS spot,
         call_delta, put_delta, call_gamma, call_vega, call_theta, call_vanna, call_vomma
  FROM option_groups
),
profile AS (
  SELECT f.frame, g.* FROM frames f JOIN snapshot_greeks g USING (snap_idx)
),
per_snapshot AS (
  SELECT snap_idx, ts,
         coalesce(sum(pull_stack), 0.0) AS net_pull_stack,
         avg(pull_stack) AS mean_pull_stack,
         coalesce(sum(CASE WHEN side = 'Ask' THEN total_depth ELSE 0.0 END), 0.0) AS total_ask_depth,
         coalesce(sum(CASE WHEN side = 'Bid' THEN total_depth ELSE 0.0 END), 0.0) AS total_bid_depth,
         arg_min_null(current_es_price, CASE WHEN current_es_price IS NOT NULL THEN row_id END) AS es_price
  FROM sbook GROUP BY snap_idx, ts
),
series AS (
  SELECT snap_idx, ts, net_pull_stack, mean_pull_stack, total_ask_depth, total_bid_depth, es_price,
         (total_bid_depth - total_ask_depth) / (total_bid_depth + total_ask_depth + 1e-9) AS imbalance_ratio,
         sum(net_pull_stack) OVER (ORDER BY snap_idx ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_flow
  FROM per_snapshot
),
atm AS (
  SELECT frame, snap_idx, spx_strike AS atm_strike, call_delta FROM (
    SELECT *, row_number() OVER (PARTITION BY frame ORDER BY abs(call_delta - 0.5), spx_strike) AS rn
    FROM profile WHERE call_delta IS NOT NULL AND spx_strike IS NOT NULL) WHERE rn = 1
),
peaks AS (
  SELECT frame, snap_idx, rank, spx_strike, call_gamma FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY frame ORDER BY call_gamma DESC, spx_strike) AS BIGINT) AS rank
    FROM profile WHERE call_gamma IS NOT NULL AND spx_strike IS NOT NULL) WHERE rank <= 1
),
vanna AS (
  SELECT a.frame, a.snap_idx, a.atm_strike,
         coalesce(sum(CASE WHEN p.spx_strike < a.atm_strike THEN p.call_vanna END), 0.0) AS vanna_below,
         coalesce(sum(CASE WHEN p.spx_strike > a.atm_strike THEN p.call_vanna END), 0.0) AS vanna_above
  FROM atm a JOIN profile p USING (frame) GROUP BY a.frame, a.snap_idx, a.atm_strike
),
deep AS (
  SELECT f.frame, l.snap_idx, l.side, l.future_strike, CAST(u.level AS INTEGER) AS level, u.size
  FROM (SELECT snap_idx, side, future_strike, arg_max(mbo, row_id) AS mbo
        FROM sbook WHERE side IN ('Ask', 'Bid') GROUP BY snap_idx, side, future_strike) l
  JOIN frames f USING (snap_idx),
  LATERAL (SELECT g AS level, l.mbo[g] AS size FROM range(8, 15) r(g)) u
  WHERE u.size >= 100
),
ladders AS (
  SELECT snap_idx, side, list_transform(r, lambda x: x.fs) AS strikes,
         list_transform(range(1, 15), lambda g: list_transform(r, lambda x: x.m[g])) AS matrix
  FROM (SELECT snap_idx, side, list({'fs': future_strike, 'm': mbo} ORDER BY future_strike, row_id) AS r
        FROM sbook WHERE side IN ('Ask', 'Bid') GROUP BY snap_idx, side)
)
