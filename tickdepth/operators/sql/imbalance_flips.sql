SELECT frame, snap_idx, future_strike, imbalance, prev_frame, prev_imbalance FROM (
  SELECT frame, snap_idx, future_strike, imbalance,
         lag(frame) OVER (PARTITION BY future_strike ORDER BY frame) AS prev_frame,
         lag(imbalance) OVER (PARTITION BY future_strike ORDER BY frame) AS prev_imbalance
  FROM dense WHERE imbalance <> 0)
WHERE sign(imbalance) = -sign(prev_imbalance)
