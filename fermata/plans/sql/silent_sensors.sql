, a AS (
  SELECT b.batch_id, 'pill' AS sensor, b.pill_id AS device_id FROM bat b, u
  WHERE b.status = 'active' AND b.start_date <= u.u AND b.pill_id IS NOT NULL
  UNION ALL
  SELECT b.batch_id, 'controller', b.controller_id FROM bat b, u
  WHERE b.status = 'active' AND b.start_date <= u.u AND b.controller_id IS NOT NULL),
t AS (
  SELECT 'pill' AS sensor, lower(device_id) AS d, time_utc FROM pill_telemetry
  UNION ALL SELECT 'controller', lower(device_id), time_utc FROM controller_telemetry),
l AS (
  SELECT a.batch_id, a.sensor, a.device_id, max(t.time_utc) AS last_at
  FROM a CROSS JOIN u LEFT JOIN t ON t.sensor = a.sensor AND t.d = a.device_id AND t.time_utc <= u.u
  GROUP BY a.batch_id, a.sensor, a.device_id)
SELECT l.batch_id, l.sensor, l.device_id, l.last_at,
       (epoch_us(u.u) - epoch_us(l.last_at)) / 3600000000.0 AS silent_hours
FROM l, u
WHERE l.last_at IS NULL OR epoch_us(u.u) - epoch_us(l.last_at) > 21600000000
