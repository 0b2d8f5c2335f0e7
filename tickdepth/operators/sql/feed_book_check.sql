WITH feed AS (
  SELECT msg_id, ts, side, future_strike, CAST(timezone('America/New_York', ts) AS DATE) AS day,
         list_reduce(list_prepend(0.0, list_transform(mbo, lambda x: CASE WHEN x IS NULL OR isnan(x) THEN 0.0 ELSE x END)),
                     lambda a, x: a + x) AS feed_depth
  FROM (SELECT *, row_number() OVER (PARTITION BY msg_id ORDER BY seq) AS copy_no FROM book_feed)
  WHERE copy_no = 1 AND side IN ('Ask', 'Bid')
), latest AS (
  SELECT f.*, (SELECT max(s.ts) FROM snapshots s WHERE s.ts <= f.ts AND CAST(timezone('America/New_York', s.ts) AS DATE) = f.day) AS at
  FROM feed f
), same_state AS (
  SELECT future_strike, snap_idx, ts, bid_depth, ask_depth, CAST(timezone('America/New_York', ts) AS DATE) AS day,
         CASE WHEN lag(snap_idx) OVER w = snap_idx - 1 AND lag(bid_depth) OVER w = bid_depth
                   AND lag(ask_depth) OVER w = ask_depth THEN NULL ELSE ts END AS began
  FROM cells WINDOW w AS (PARTITION BY future_strike, CAST(timezone('America/New_York', ts) AS DATE) ORDER BY snap_idx)
), since AS (
  SELECT *, last_value(began IGNORE NULLS) OVER (PARTITION BY future_strike, day ORDER BY snap_idx
                                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS book_since
  FROM same_state
)
SELECT l.msg_id, l.ts, l.side, l.future_strike, l.feed_depth,
       CASE WHEN l.side = 'Ask' THEN c.ask_depth ELSE c.bid_depth END AS book_depth,
       l.feed_depth - CASE WHEN l.side = 'Ask' THEN c.ask_depth ELSE c.bid_depth END AS depth_gap, c.book_since
FROM latest l LEFT JOIN since c ON c.ts = l.at AND c.future_strike = l.future_strike
