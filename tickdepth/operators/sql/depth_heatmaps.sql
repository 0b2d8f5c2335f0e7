SELECT f.frame, f.snap_idx, s.side, coalesce(l.strikes, []::DOUBLE[]) AS strikes,
       coalesce(l.matrix, list_transform(range(14), lambda i: []::DOUBLE[])) AS matrix
FROM frames f CROSS JOIN (VALUES ('Ask'), ('Bid')) s(side)
LEFT JOIN ladders l ON l.snap_idx = f.snap_idx AND l.side = s.side
