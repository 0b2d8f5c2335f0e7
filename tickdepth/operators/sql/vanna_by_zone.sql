SELECT frame, snap_idx, atm_strike, vanna_below, vanna_above FROM vanna
