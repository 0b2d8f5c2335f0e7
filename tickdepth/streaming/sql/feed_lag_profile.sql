SELECT to_timestamp(CAST(floor(epoch_us(recv_ts) / 3600000000) AS BIGINT) * 3600) AS recv_hour,
       CAST(count(*) AS BIGINT) AS n_messages,
       CAST(count(CASE WHEN lag_us > 60000000 THEN 1 END) AS BIGINT) AS n_late,
       CAST(count(CASE WHEN lag_us < 0 THEN 1 END) AS BIGINT) AS n_negative_lag,
       avg(lag_us) AS mean_lag_us, max(lag_us) AS max_lag_us
FROM msgs GROUP BY ALL
