SELECT frame, snap_idx, atm_strike, call_delta FROM atm
