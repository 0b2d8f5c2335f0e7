-- Shared prefix of the feed reference queries: messages as the feed ingest defines them.
-- DuckDB over the raw table book_feed; delay 60 seconds.
first_copies AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY msg_id ORDER BY seq) AS copy_no FROM book_feed)
  WHERE copy_no = 1
),
messages AS (
  SELECT msg_id, seq, ts, recv_ts, CAST(epoch_us(recv_ts) - epoch_us(ts) AS BIGINT) AS lag_us, side,
         future_strike, CASE WHEN isnan(pull_stack) THEN NULL ELSE pull_stack END AS pull_stack,
         es_price, spx_strike, spx_price,
         greeks.call_delta AS call_delta, greeks.put_delta AS put_delta, greeks.call_gamma AS call_gamma,
         greeks.call_vega AS call_vega, greeks.call_theta AS call_theta, greeks.call_vanna AS call_vanna,
         greeks.call_vomma AS call_vomma,
         list_transform(mbo, lambda x: CASE WHEN x IS NULL OR isnan(x) THEN 0.0 ELSE x END) AS mbo
  FROM first_copies
),
msgs AS (
  SELECT *, list_reduce(list_prepend(0.0, mbo), lambda a, x: a + x) AS total_depth FROM messages
),
on_time AS (
  SELECT * FROM msgs
  WHERE lag_us <= 60000000
    AND ts + INTERVAL 60 SECOND <= (SELECT max(recv_ts) FROM book_feed)
),
closed AS (
  SELECT ts,
         coalesce(sum(pull_stack), 0.0) AS net_pull_stack,
         avg(pull_stack) AS mean_pull_stack,
         coalesce(sum(CASE WHEN side = 'Ask' THEN total_depth ELSE 0.0 END), 0.0) AS total_ask_depth,
         coalesce(sum(CASE WHEN side = 'Bid' THEN total_depth ELSE 0.0 END), 0.0) AS total_bid_depth,
         arg_min_null(es_price, CASE WHEN es_price IS NOT NULL THEN seq END) AS es_price,
         CAST(count(*) AS BIGINT) AS n_rows
  FROM on_time GROUP BY ts
)
