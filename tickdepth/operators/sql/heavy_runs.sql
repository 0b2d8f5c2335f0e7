WITH classed AS (
  SELECT future_strike, snap_idx, ts, CAST(timezone('America/New_York', ts) AS DATE) AS day,
         CASE WHEN bid_depth - ask_depth >= 0 THEN 'bid_heavy' ELSE 'ask_heavy' END AS imbalance_class
  FROM cells
), marked AS (
  SELECT *, CASE WHEN lag(snap_idx) OVER w = snap_idx - 1 AND lag(imbalance_class) OVER w = imbalance_class
                 THEN 0 ELSE 1 END AS starts
  FROM classed WINDOW w AS (PARTITION BY future_strike, day ORDER BY snap_idx)
), numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY future_strike ORDER BY snap_idx) AS run FROM marked
)
SELECT future_strike, min(imbalance_class) AS imbalance_class, min(snap_idx) AS start_snap_idx,
       max(snap_idx) AS end_snap_idx, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_snapshots,
       (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS seconds
FROM numbered GROUP BY future_strike, run
