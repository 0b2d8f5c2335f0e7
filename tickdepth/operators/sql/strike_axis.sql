SELECT strike_idx, future_strike, n_rows FROM strikes
