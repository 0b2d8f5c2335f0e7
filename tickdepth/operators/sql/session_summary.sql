SELECT CAST(timezone('America/New_York', ts) AS DATE) AS session_date,
       min(snap_idx) AS first_snap_idx, max(snap_idx) AS last_snap_idx,
       max(snap_idx) - min(snap_idx) + 1 AS n_snapshots, CAST(count(*) AS BIGINT) AS n_rows,
       min(ts) AS first_ts, max(ts) AS last_ts, min(future_strike) AS min_strike, max(future_strike) AS max_strike,
       coalesce(sum(pull_stack), 0.0) AS net_pull_stack
FROM sbook GROUP BY ALL
