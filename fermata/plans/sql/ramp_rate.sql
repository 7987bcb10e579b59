, w AS (
  SELECT g.batch_id, g.cutoff, p.time_utc, p.temp
  FROM grid g JOIN pill p ON p.device_id = g.pill_id AND p.temp IS NOT NULL
   AND p.time_utc BETWEEN greatest(g.start_date, g.cutoff - INTERVAL 6 HOUR) AND g.cutoff),
e AS (
  SELECT batch_id, cutoff, arg_min(temp, time_utc) AS v0, min(time_utc) AS t0,
         arg_max(temp, time_utc) AS v1, max(time_utc) AS t1
  FROM w GROUP BY 1, 2)
SELECT g.batch_id, g.cutoff,
       CASE WHEN (epoch_us(e.t1) - epoch_us(e.t0)) / 3600000000.0 >= 1
            THEN CAST(e.v1 - e.v0 AS DOUBLE) / ((epoch_us(e.t1) - epoch_us(e.t0)) / 3600000000.0) END
         AS ramp_c_per_hour
FROM grid g LEFT JOIN e ON e.batch_id = g.batch_id AND e.cutoff = g.cutoff
