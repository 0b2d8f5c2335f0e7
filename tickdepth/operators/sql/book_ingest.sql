SELECT row_id, file_name, line_no, ts, side, future_strike, pull_stack, current_es_price, spx_strike, t, spx_price, call_delta, put_delta, call_gamma, call_theta, call_vega, call_vanna, call_vomma, call_charm, call_rho, mbo, total_depth FROM book
