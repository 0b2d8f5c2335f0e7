WITH wall AS (
  SELECT snap_idx, ts, side, future_strike
  FROM (SELECT snap_idx, ts, side, future_strike, arg_max(mbo, row_id) AS mbo
        FROM sbook WHERE side IN ('Ask', 'Bid') GROUP BY ALL)
  WHERE list_max(mbo[8:14]) >= 100
), priced AS (
  SELECT snap_idx, ts, es_price / 100 AS new_price,
         lag(es_price / 100) OVER (PARTITION BY CAST(timezone('America/New_York', ts) AS DATE) ORDER BY snap_idx) AS old_price
  FROM series WHERE es_price IS NOT NULL
), crossed AS (
  SELECT snap_idx, ts, 'Ask' AS side, future_strike FROM priced, strikes
  WHERE future_strike > old_price AND future_strike <= new_price
  UNION ALL
  SELECT snap_idx, ts, 'Bid', future_strike FROM priced, strikes
  WHERE future_strike < old_price AND future_strike >= new_price
)
SELECT c.snap_idx, c.ts, c.side, c.future_strike, max(w.ts) AS wall_ts, max(w.snap_idx) < c.snap_idx - 1 AS pulled
FROM crossed c JOIN wall w ON c.side = w.side AND c.future_strike = w.future_strike
  AND w.snap_idx < c.snap_idx AND w.ts >= c.ts - INTERVAL 300 SECOND
GROUP BY c.snap_idx, c.ts, c.side, c.future_strike
