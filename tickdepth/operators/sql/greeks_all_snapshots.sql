SELECT snap_idx, pos, spx_strike, spot, call_delta, put_delta, call_gamma, call_vega, call_theta, call_vanna, call_vomma FROM snapshot_greeks
