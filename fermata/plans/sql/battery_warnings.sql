, w AS (
  SELECT b.batch_id, b.pill_id, arg_max(p.battery, p.time_utc) AS battery_percent
  FROM bat b LEFT JOIN pill p ON p.device_id = b.pill_id AND p.time_utc <= b.start_date
   AND p.battery IS NOT NULL
  WHERE b.pill_id IS NOT NULL
  GROUP BY b.batch_id, b.pill_id)
SELECT batch_id, pill_id, battery_percent, battery_percent < 30 AS low_battery FROM w
