, w AS (
  SELECT g.batch_id, g.cutoff, p.time_utc, p.sg
  FROM grid g JOIN pill p ON p.device_id = g.pill_id AND p.sg IS NOT NULL
   AND p.time_utc BETWEEN greatest(g.start_date, g.cutoff - INTERVAL 24 HOUR) AND g.cutoff),
e AS (
  SELECT batch_id, cutoff, count(*) AS n, arg_min(sg, time_utc) AS sg0, min(time_utc) AS t0,
         arg_max(sg, time_utc) AS sg1, max(time_utc) AS t1
  FROM w GROUP BY 1, 2)
SELECT g.batch_id, g.cutoff,
       CASE WHEN e.n >= 2 THEN CAST(e.sg1 - e.sg0 AS DOUBLE)
            / ((epoch_us(e.t1) - epoch_us(e.t0)) / 86400000000.0) END AS velocity_sg_per_day,
       coalesce(e.n, 0) AS n_points
FROM grid g LEFT JOIN e ON e.batch_id = g.batch_id AND e.cutoff = g.cutoff
