, d AS (
  SELECT device_id, time_utc, temp, sg,
         lag(temp) OVER w AS prev_temp, lag(sg) OVER w AS prev_sg, lag(time_utc) OVER w AS prev_t
  FROM pill WINDOW w AS (PARTITION BY device_id ORDER BY time_utc))
SELECT device_id, time_utc, CAST(temp - prev_temp AS DECIMAL(18,13)) AS temp_delta,
       CAST(sg - prev_sg AS DECIMAL(18,13)) AS sg_delta,
       (epoch_us(time_utc) - epoch_us(prev_t)) / 60000000.0 AS minutes_since_previous
FROM d
