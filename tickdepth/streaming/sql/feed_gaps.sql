SELECT session_date, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1000000.0 AS gap_seconds
FROM (
  SELECT CAST(timezone('America/New_York', recv_ts) AS DATE) AS session_date, recv_ts AS gap_start,
         lead(recv_ts) OVER (PARTITION BY CAST(timezone('America/New_York', recv_ts) AS DATE) ORDER BY recv_ts) AS gap_end
  FROM msgs)
WHERE epoch_us(gap_end) - epoch_us(gap_start) > 30000000
