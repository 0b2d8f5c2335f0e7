SELECT file_name, line_no, first_line_no, copies FROM (
  SELECT file_name, line_no, min(line_no) OVER w AS first_line_no, CAST(count(*) OVER w AS BIGINT) AS copies
  FROM book_lines
  WINDOW w AS (PARTITION BY file_name, timestamp, side, future_strike, mbo_pulling_stacking, current_es_price, spx_strike, t, spx_price, call_delta, put_delta, call_gamma, call_theta, call_vega, call_vanna, call_vomma, call_charm, call_rho, mbo_1, mbo_2, mbo_3, mbo_4, mbo_5, mbo_6, mbo_7, mbo_8, mbo_9, mbo_10, mbo_11, mbo_12, mbo_13, mbo_14))
WHERE line_no > first_line_no
