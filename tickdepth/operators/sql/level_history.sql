WITH dated AS (
  SELECT *, CAST(timezone('America/New_York', ts) AS DATE) AS day FROM cells
), marked AS (
  SELECT *, CASE WHEN lag(snap_idx) OVER w = snap_idx - 1 AND lag(bid_depth) OVER w = bid_depth
                      AND lag(ask_depth) OVER w = ask_depth THEN 0 ELSE 1 END AS starts
  FROM dated WINDOW w AS (PARTITION BY future_strike, day ORDER BY snap_idx)
), numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY future_strike ORDER BY snap_idx) AS run FROM marked
), states AS (
  SELECT future_strike, min(ts) AS valid_from, max(ts) AS last_ts, min(day) AS day, min(bid_depth) AS bid_depth,
         min(ask_depth) AS ask_depth, count(*) AS n_snapshots
  FROM numbered GROUP BY future_strike, run
), axis AS (
  SELECT ts, lead(ts) OVER (PARTITION BY CAST(timezone('America/New_York', ts) AS DATE) ORDER BY ts) AS next_ts FROM snapshots
)
SELECT future_strike, valid_from, next_ts AS valid_to, bid_depth, ask_depth, n_snapshots
FROM states JOIN axis ON last_ts = axis.ts
