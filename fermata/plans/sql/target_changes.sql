, d AS (
  SELECT device_id, time_utc, target, lag(target) OVER w AS old, row_number() OVER w AS rn
  FROM ctl WINDOW w AS (PARTITION BY device_id ORDER BY time_utc))
SELECT device_id, time_utc, old AS old_target, target AS new_target
FROM d WHERE rn > 1 AND old IS DISTINCT FROM target
