SELECT frame, snap_idx,
       list(spx_strike ORDER BY pos) AS spx_strike, list(call_delta ORDER BY pos) AS call_delta,
       list(put_delta ORDER BY pos) AS put_delta, list(call_gamma ORDER BY pos) AS call_gamma,
       list(call_vega ORDER BY pos) AS call_vega, list(call_theta ORDER BY pos) AS call_theta,
       list(call_vanna ORDER BY pos) AS call_vanna, list(call_vomma ORDER BY pos) AS call_vomma,
       max(spot) AS spot
FROM profile GROUP BY frame, snap_idx
