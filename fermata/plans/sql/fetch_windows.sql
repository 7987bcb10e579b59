, t AS (
  SELECT 'pill' AS sensor, lower(device_id) AS d, time_utc FROM pill_telemetry
  UNION ALL SELECT 'controller', lower(device_id), time_utc FROM controller_telemetry),
a AS (
  SELECT batch_id, start_date, 'pill' AS sensor, pill_id AS device_id FROM bat
  WHERE status = 'active' AND pill_id IS NOT NULL
  UNION ALL
  SELECT batch_id, start_date, 'controller', controller_id FROM bat
  WHERE status = 'active' AND controller_id IS NOT NULL)
SELECT a.batch_id, a.sensor, a.device_id, coalesce(max(t.time_utc), a.start_date) AS resume_from,
       count(DISTINCT t.time_utc) AS n_stored
FROM a LEFT JOIN t ON t.sensor = a.sensor AND t.d = a.device_id AND t.time_utc >= a.start_date
GROUP BY a.batch_id, a.sensor, a.device_id, a.start_date
