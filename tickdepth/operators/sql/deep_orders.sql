SELECT frame, snap_idx, side, future_strike, level, size FROM deep
