WITH surface AS (
  SELECT u.greek, p.frame, p.snap_idx, p.pos, p.spx_strike,
         CASE u.greek WHEN 'call_delta' THEN p.call_delta WHEN 'call_gamma' THEN p.call_gamma ELSE p.call_vega END AS value
  FROM profile p CROSS JOIN (VALUES ('call_delta'), ('call_gamma'), ('call_vega')) u(greek)
  WHERE p.frame < 40
), per_frame AS (
  SELECT greek, frame, snap_idx, list(value ORDER BY pos) AS vals, list(spx_strike ORDER BY pos) AS strikes
  FROM surface GROUP BY greek, frame, snap_idx
)
SELECT greek,
       coalesce(max(CASE WHEN frame = 0 THEN strikes END), []::DOUBLE[]) AS axis,
       list(snap_idx ORDER BY frame) AS snaps,
       list(vals ORDER BY frame) AS "values"
FROM per_frame GROUP BY greek
