, chg AS (
  SELECT lower(device_id) AS dev, changed_at FROM control_log
  WHERE action = 'set_target_temperature' AND changed_at IS NOT NULL),
sw AS (
  SELECT g.batch_id, g.cutoff, g.pill_id, g.controller_id,
         greatest(coalesce(max(c.changed_at), g.start_date) + INTERVAL 2 HOUR,
                  g.cutoff - INTERVAL 12 HOUR) AS window_start
  FROM grid g LEFT JOIN chg c ON c.dev = g.controller_id AND c.changed_at <= g.cutoff
  GROUP BY g.batch_id, g.cutoff, g.start_date, g.pill_id, g.controller_id),
pairs AS (
  SELECT s.batch_id, s.cutoff, p.temp - c.temp AS gap
  FROM sw s
  JOIN pill p ON p.device_id = s.pill_id AND p.time_utc BETWEEN s.window_start AND s.cutoff
  JOIN ctl c ON c.device_id = s.controller_id
            AND abs(epoch_us(c.time_utc) - epoch_us(p.time_utc)) <= 600000000),
agg AS (SELECT batch_id, cutoff, CAST(avg(gap) AS DOUBLE) AS g, count(*) AS n FROM pairs GROUP BY 1, 2)
SELECT g.batch_id, g.cutoff, a.g AS stable_gap_c, coalesce(a.n, 0) AS stable_gap_points
FROM grid g LEFT JOIN agg a ON a.batch_id = g.batch_id AND a.cutoff = g.cutoff
