SELECT f.frame, f.snap_idx, f.ts, f.label, a.atm_strike, k.spx_strike AS gamma_peak_strike,
       v.vanna_below, v.vanna_above, s.net_pull_stack, s.imbalance_ratio, s.cum_flow
FROM frames f
LEFT JOIN atm a USING (frame)
LEFT JOIN peaks k ON k.frame = f.frame AND k.rank = 1
LEFT JOIN vanna v ON v.frame = f.frame
LEFT JOIN series s ON s.snap_idx = f.snap_idx
