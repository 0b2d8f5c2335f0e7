WITH priced AS (
  SELECT s.snap_idx, s.ts, g.spot, CAST(timezone('America/New_York', s.ts) AS DATE) AS day, p.peak
  FROM snapshots s
  JOIN (SELECT snap_idx, min(spot) AS spot FROM snapshot_greeks GROUP BY snap_idx) g USING (snap_idx)
  LEFT JOIN (SELECT snap_idx, spx_strike AS peak FROM (
    SELECT *, row_number() OVER (PARTITION BY snap_idx ORDER BY call_gamma DESC, spx_strike) AS rank
    FROM snapshot_greeks WHERE call_gamma IS NOT NULL AND spx_strike IS NOT NULL) WHERE rank = 1) p USING (snap_idx)
  WHERE g.spot IS NOT NULL
), moved AS (
  SELECT *, lag(spot) OVER w AS old_spot, lag(peak) OVER w AS old_peak FROM priced WINDOW w AS (PARTITION BY day ORDER BY snap_idx)
), crossed AS (
  SELECT snap_idx, ts, day, spot, old_peak AS peak_strike, CASE WHEN old_spot < old_peak THEN 'up' ELSE 'down' END AS direction
  FROM moved WHERE (old_spot < old_peak AND spot >= old_peak) OR (old_spot > old_peak AND spot <= old_peak)
), measured AS (
  SELECT c.*, c.spot - (SELECT arg_max(p.spot, p.ts) FROM priced p WHERE p.day = c.day AND p.ts <= c.ts - INTERVAL 60 SECOND) AS move_before,
         (SELECT arg_min(p.spot, p.ts) FROM priced p WHERE p.day = c.day AND p.ts >= c.ts + INTERVAL 60 SECOND) - c.spot AS move_after
  FROM crossed c
)
SELECT snap_idx, ts, peak_strike, direction, move_before, move_after,
       CASE WHEN move_before IS NOT NULL AND move_after IS NOT NULL
            THEN CASE WHEN direction = 'up' THEN move_after ELSE -move_after END > 0 AND abs(move_after) > abs(move_before) END AS faster
FROM measured
