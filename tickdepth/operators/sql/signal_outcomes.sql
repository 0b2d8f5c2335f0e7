WITH priced AS (
  SELECT ts, es_price, imbalance_ratio, net_pull_stack, CAST(timezone('America/New_York', ts) AS DATE) AS day
  FROM series WHERE es_price IS NOT NULL
), asked AS (
  SELECT p.*, h.horizon_s, ts + to_seconds(h.horizon_s) AS due
  FROM priced p, (SELECT unnest([10, 60, 300]::BIGINT[]) AS horizon_s) h
), moved AS (
  SELECT a.horizon_s, l.es_price - a.es_price AS move, a.imbalance_ratio, a.net_pull_stack
  FROM asked a ASOF JOIN priced l ON a.day = l.day AND a.due <= l.ts
), signals AS (
  SELECT 'imbalance_ratio' AS signal, horizon_s, move, imbalance_ratio AS value FROM moved
  UNION ALL SELECT 'net_pull_stack', horizon_s, move, net_pull_stack FROM moved
)
SELECT signal, horizon_s, CAST(coalesce(sign(value), 0) AS INTEGER) AS signal_sign, count(*) AS n_snapshots,
       count(*) FILTER (move > 0) AS n_up, count(*) FILTER (move < 0) AS n_down,
       avg(move) AS mean_move, avg(abs(move)) AS mean_abs_move
FROM signals GROUP BY ALL
