SELECT side, future_strike, level, min(ts) AS since_ts, min(ts) FILTER (ts >= since + INTERVAL 60 SECOND) AS stood_ts,
       arg_min(size, ts) FILTER (ts >= since + INTERVAL 60 SECOND) AS size
FROM (
  SELECT *, min(ts) OVER (PARTITION BY day, side, future_strike, level, stand) AS since
  FROM (
    SELECT *, sum(CASE WHEN size < 100 THEN 1 ELSE 0 END) OVER (PARTITION BY day, side, future_strike, level ORDER BY ts) AS stand
    FROM (
      SELECT ts, CAST(timezone('America/New_York', ts) AS DATE) AS day, side, future_strike, CAST(g AS INTEGER) AS level, mbo[g] AS size
      FROM (SELECT ts, side, future_strike, arg_max(mbo, seq) AS mbo FROM on_time WHERE side IN ('Ask', 'Bid') GROUP BY ALL),
           range(8, 15) r(g)))
  WHERE size >= 100)
GROUP BY day, side, future_strike, level, stand, since
HAVING count(*) FILTER (ts >= since + INTERVAL 60 SECOND) > 0
