WITH sizes AS (
  SELECT DISTINCT file_name, line_no, len(list_filter(
           [mbo_1, mbo_2, mbo_3, mbo_4, mbo_5, mbo_6, mbo_7, mbo_8, mbo_9, mbo_10, mbo_11, mbo_12, mbo_13, mbo_14],
           lambda x: x IS NULL OR NOT regexp_full_match(x, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'))) > 0 AS unreadable
  FROM book_lines
),
broken AS (
  SELECT b.file_name, b.line_no, unnest([
    CASE WHEN side IS NULL OR side NOT IN ('Ask', 'Bid') THEN 'side' END,
    CASE WHEN future_strike * 4 <> floor(future_strike * 4) THEN 'grid' END,
    CASE WHEN unreadable THEN 'size_unreadable' END,
    CASE WHEN list_min(mbo) < 0 THEN 'size_negative' END,
    CASE WHEN current_es_price IS NULL OR spx_price IS NULL THEN 'price_missing' END,
    CASE WHEN call_delta IS NULL OR put_delta IS NULL OR call_gamma IS NULL OR call_vega IS NULL OR call_theta IS NULL
              OR call_vanna IS NULL OR call_vomma IS NULL THEN 'greek_missing' END,
    CASE WHEN call_delta NOT BETWEEN 0 AND 1 OR put_delta NOT BETWEEN -1 AND 0 THEN 'delta_range' END]) AS rule
  FROM book b JOIN sizes USING (file_name, line_no)
)
SELECT file_name, rule, CAST(count(*) AS BIGINT) AS n_lines, min(line_no) AS first_line_no, any_value(n_accepted) AS n_accepted
FROM broken JOIN (SELECT file_name, CAST(count(*) AS BIGINT) AS n_accepted FROM book GROUP BY file_name) USING (file_name)
WHERE rule IS NOT NULL GROUP BY file_name, rule
