, r AS (
  SELECT DISTINCT 'pill' AS sensor, lower(device_id) AS device_id, time_utc FROM pill_telemetry
  UNION
  SELECT DISTINCT 'controller', lower(device_id), time_utc FROM controller_telemetry),
g AS (
  SELECT *, (epoch_us(time_utc) - epoch_us(lag(time_utc) OVER (PARTITION BY sensor, device_id ORDER BY time_utc)))
            / 60000000.0 AS gap
  FROM r)
SELECT sensor, device_id, CAST(timezone('UTC', time_utc) AS DATE) AS day, count(*) AS n_readings,
       min(time_utc) AS first_at, max(time_utc) AS last_at, max(gap) AS max_silence_minutes
FROM g GROUP BY 1, 2, 3
