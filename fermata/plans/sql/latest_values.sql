, pl AS (
  SELECT g.batch_id, g.cutoff, arg_max(p.battery, p.time_utc) FILTER (WHERE p.battery IS NOT NULL) AS batt,
         max(p.time_utc) AS pill_at, arg_max_null(p.sg, p.time_utc) AS sg, arg_max_null(p.temp, p.time_utc) AS temp
  FROM grid g LEFT JOIN pill p ON p.device_id = g.pill_id AND p.time_utc <= g.cutoff
  GROUP BY 1, 2),
cl AS (
  SELECT g.batch_id, g.cutoff, max(c.time_utc) AS controller_at,
         arg_max_null(c.temp, c.time_utc) AS ctemp, arg_max_null(c.target, c.time_utc) AS target
  FROM grid g LEFT JOIN ctl c ON c.device_id = g.controller_id AND c.time_utc <= g.cutoff
  GROUP BY 1, 2)
SELECT pl.batch_id, pl.cutoff, pl.batt AS pill_battery_percent, pl.pill_at, pl.sg AS pill_sg,
       pl.temp AS pill_temp, cl.controller_at, cl.ctemp AS controller_temp, cl.target
FROM pl JOIN cl ON pl.batch_id = cl.batch_id AND pl.cutoff = cl.cutoff
