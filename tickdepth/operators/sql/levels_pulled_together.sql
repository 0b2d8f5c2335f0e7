WITH known AS (SELECT snap_idx, future_strike, avg_pull_stack < 0 AS pulled FROM cells WHERE avg_pull_stack IS NOT NULL)
SELECT strike_a, strike_b, n_both, n_a, n_b, n_together, n_together * n_both / (n_a * n_b) AS lift
FROM (SELECT a.future_strike AS strike_a, b.future_strike AS strike_b, count(*) AS n_both,
             count(*) FILTER (a.pulled) AS n_a, count(*) FILTER (b.pulled) AS n_b,
             count(*) FILTER (a.pulled AND b.pulled) AS n_together
      FROM known a JOIN known b ON a.snap_idx = b.snap_idx AND a.future_strike < b.future_strike GROUP BY ALL)
WHERE n_together > 0
