SELECT u.greek, p.frame, p.snap_idx, p.pos, p.spx_strike, a.spx_strike AS axis_strike,
       CASE u.greek WHEN 'call_delta' THEN p.call_delta WHEN 'call_gamma' THEN p.call_gamma ELSE p.call_vega END AS value
FROM profile p LEFT JOIN (SELECT pos, spx_strike FROM profile WHERE frame = 0) a USING (pos)
CROSS JOIN (VALUES ('call_delta'), ('call_gamma'), ('call_vega')) u(greek)
WHERE p.frame < 40
