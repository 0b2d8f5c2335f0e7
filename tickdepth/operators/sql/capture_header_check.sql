WITH h AS (SELECT file_name, string_split(header, ',') AS hdr FROM capture_files),
checked AS (
  SELECT file_name,
         list_filter(['timestamp', 'Side', 'future_strike', 'MBO_pulling_stacking', 'current_es_price', 'spx_strike', 'spx_price', 'call_delta', 'put_delta', 'call_gamma', 'call_theta', 'call_vega', 'call_vanna', 'call_vomma', 'MBO_1', 'MBO_2', 'MBO_3', 'MBO_4', 'MBO_5', 'MBO_6', 'MBO_7', 'MBO_8', 'MBO_9', 'MBO_10', 'MBO_11', 'MBO_12', 'MBO_13', 'MBO_14'], lambda n: NOT list_contains(hdr, n)) AS missing,
         list_filter(hdr, lambda n: NOT list_contains(['timestamp', 'Side', 'future_strike', 'MBO_pulling_stacking', 'current_es_price', 'spx_strike', 'spx_price', 'call_delta', 'put_delta', 'call_gamma', 'call_theta', 'call_vega', 'call_vanna', 'call_vomma', 'MBO_1', 'MBO_2', 'MBO_3', 'MBO_4', 'MBO_5', 'MBO_6', 'MBO_7', 'MBO_8', 'MBO_9', 'MBO_10', 'MBO_11', 'MBO_12', 'MBO_13', 'MBO_14', 't', 'call_charm', 'call_rho'], n)) AS extra,
         list_filter(hdr, lambda n, i: list_position(hdr, n) = i AND len(list_filter(hdr, lambda m: m = n)) > 1) AS duplicated
  FROM h)
SELECT file_name, missing, extra, duplicated, len(missing) = 0 AND len(duplicated) = 0 AS ok FROM checked
