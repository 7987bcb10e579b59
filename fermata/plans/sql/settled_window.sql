, chg AS (
  SELECT lower(device_id) AS dev, changed_at FROM control_log
  WHERE action = 'set_target_temperature' AND changed_at IS NOT NULL),
lc AS (
  SELECT g.batch_id, g.cutoff, coalesce(max(c.changed_at), g.start_date) AS last_change_at
  FROM grid g LEFT JOIN chg c ON c.dev = g.controller_id AND c.changed_at <= g.cutoff
  GROUP BY g.batch_id, g.cutoff, g.start_date)
SELECT batch_id, cutoff, last_change_at,
       greatest(last_change_at + INTERVAL 2 HOUR, cutoff - INTERVAL 12 HOUR) AS window_start
FROM lc
