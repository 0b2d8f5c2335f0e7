SELECT frame, snap_idx, rank, spx_strike, call_gamma FROM peaks
