SELECT snap_idx, ts, net_pull_stack, base_mean, base_std,
       abs(net_pull_stack - base_mean) > 3 * base_std AS burst
FROM (SELECT snap_idx, ts, net_pull_stack, avg(net_pull_stack) OVER w AS base_mean,
             stddev_pop(net_pull_stack) OVER w AS base_std
      FROM series WINDOW w AS (ORDER BY snap_idx ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING))
WHERE snap_idx >= 20
