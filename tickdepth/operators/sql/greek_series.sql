SELECT frame, snap_idx, pos, spx_strike, spot, u.greek,
       CASE u.greek WHEN 'call_delta' THEN call_delta ELSE put_delta END AS value
FROM profile CROSS JOIN (VALUES ('call_delta'), ('put_delta')) u(greek)
