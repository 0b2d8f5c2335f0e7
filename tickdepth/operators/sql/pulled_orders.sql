SELECT d.frame, d.snap_idx, d.side, d.future_strike, d.level, d.size, d.frame + 1 AS next_frame
FROM deep d
WHERE d.frame < (SELECT max(frame) FROM frames)
  AND NOT EXISTS (SELECT 1 FROM deep e WHERE e.frame = d.frame + 1 AND e.side = d.side
                  AND e.future_strike = d.future_strike AND e.level = d.level)
