SELECT ts, future_strike,
       coalesce(arg_max_null(total_depth, CASE WHEN side IS DISTINCT FROM 'Ask' THEN seq END), 0.0) AS bid_depth,
       coalesce(arg_max_null(total_depth, CASE WHEN side IS NOT DISTINCT FROM 'Ask' THEN seq END), 0.0) AS ask_depth,
       coalesce(arg_max_null(total_depth, CASE WHEN side IS DISTINCT FROM 'Ask' THEN seq END), 0.0)
         - coalesce(arg_max_null(total_depth, CASE WHEN side IS NOT DISTINCT FROM 'Ask' THEN seq END), 0.0) AS imbalance,
       CASE WHEN count(pull_stack) = count(*) THEN avg(pull_stack) END AS avg_pull_stack,
       CAST(count(*) AS BIGINT) AS n_rows
FROM on_time GROUP BY ts, future_strike
