SELECT msg_id, seq, ts, recv_ts, lag_us FROM msgs WHERE lag_us > 60000000
