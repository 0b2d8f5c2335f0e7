SELECT msg_id, seq, ts, recv_ts, lag_us, side, future_strike, pull_stack, es_price, spx_strike, spx_price,
       call_delta, put_delta, call_gamma, call_vega, call_theta, call_vanna, call_vomma, mbo, total_depth
FROM msgs
