, kp AS (
  SELECT 'pill' AS sensor, lower(device_id) AS device_id, time_utc, count(*) AS n,
         sum(CASE WHEN epoch_us(fetched_at) - epoch_us(time_utc) > 86400000000 THEN 1 ELSE 0 END) AS late,
         (coalesce(min(temperature_c) <> max(temperature_c), false)
          OR coalesce(min(gravity) <> max(gravity), false)
          OR coalesce(min(gravity_velocity) <> max(gravity_velocity), false)
          OR coalesce(min(battery_percent) <> max(battery_percent), false)
          OR coalesce(min(rssi_dbm) <> max(rssi_dbm), false)) AS conflicting
  FROM pill_telemetry GROUP BY 1, 2, 3),
kc AS (
  SELECT 'controller' AS sensor, lower(device_id) AS device_id, time_utc, count(*) AS n,
         sum(CASE WHEN epoch_us(fetched_at) - epoch_us(time_utc) > 86400000000 THEN 1 ELSE 0 END) AS late,
         (coalesce(min(temperature_c) <> max(temperature_c), false)
          OR coalesce(min(target_temperature_c) <> max(target_temperature_c), false)
          OR coalesce(min(rssi_dbm) <> max(rssi_dbm), false)) AS conflicting
  FROM controller_telemetry GROUP BY 1, 2, 3),
k AS (SELECT * FROM kp UNION ALL SELECT * FROM kc)
SELECT sensor, device_id, CAST(timezone('UTC', time_utc) AS DATE) AS day, sum(n) AS n_rows,
       count(*) AS n_keys, sum(CASE WHEN n > 1 THEN 1 ELSE 0 END) AS replayed_keys,
       sum(CASE WHEN conflicting THEN 1 ELSE 0 END) AS conflicting_keys, sum(late) AS late_rows
FROM k GROUP BY 1, 2, 3
