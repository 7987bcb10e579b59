, d AS (
  SELECT device_id, time_utc, temp, target, lag(target) OVER w AS old, row_number() OVER w AS rn
  FROM ctl WINDOW w AS (PARTITION BY device_id ORDER BY time_utc)),
chg AS (SELECT device_id, time_utc FROM d WHERE rn > 1 AND old IS DISTINCT FROM target),
s AS (
  SELECT d.device_id, d.time_utc, d.temp, d.target, c.time_utc AS last_chg
  FROM d ASOF LEFT JOIN chg c ON c.device_id = d.device_id AND c.time_utc <= d.time_utc)
SELECT device_id, CAST(timezone('UTC', time_utc) AS DATE) AS day, count(*) AS n_readings,
       avg(CAST(abs(temp - target) AS DOUBLE)) AS mean_abs_error_c,
       max(CAST(abs(temp - target) AS DOUBLE)) AS max_abs_error_c
FROM s
WHERE (last_chg IS NULL OR epoch_us(time_utc) - epoch_us(last_chg) >= 7200000000)
  AND temp IS NOT NULL AND target IS NOT NULL
GROUP BY 1, 2
