SELECT p.snap_idx, p.ts, p.es_price, g.spot
FROM per_snapshot p JOIN (SELECT snap_idx, spot FROM snapshot_greeks WHERE pos = 0) g USING (snap_idx)
