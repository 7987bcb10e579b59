, w AS (
  SELECT g.batch_id, g.cutoff, p.time_utc, p.sg
  FROM grid g JOIN pill p ON p.device_id = g.pill_id AND p.sg IS NOT NULL
   AND p.time_utc BETWEEN greatest(g.start_date, g.cutoff - INTERVAL 24 HOUR) AND g.cutoff),
e AS (
  SELECT batch_id, cutoff, count(*) AS n, arg_min(sg, time_utc) AS sg0, min(time_utc) AS t0,
         arg_max(sg, time_utc) AS sg1, max(time_utc) AS t1
  FROM w GROUP BY 1, 2),
v AS (
  SELECT g.batch_id, g.cutoff,
         CASE WHEN e.n >= 2 THEN CAST(e.sg1 - e.sg0 AS DOUBLE)
              / ((epoch_us(e.t1) - epoch_us(e.t0)) / 86400000000.0) END AS velocity
  FROM grid g LEFT JOIN e ON e.batch_id = g.batch_id AND e.cutoff = g.cutoff),
pw AS (
  SELECT g.batch_id, g.cutoff,
         arg_min(p.sg, p.time_utc) FILTER (WHERE p.sg IS NOT NULL) AS og,
         arg_max(p.sg, p.time_utc) FILTER (WHERE p.sg IS NOT NULL) AS sg
  FROM grid g LEFT JOIN pill p ON p.device_id = g.pill_id AND p.time_utc BETWEEN g.start_date AND g.cutoff
  GROUP BY 1, 2),
bp AS (
  SELECT g.batch_id, g.cutoff, (epoch_us(g.cutoff) - epoch_us(g.start_date)) / 3600000000.0 AS hours_in,
         CASE WHEN pw.og > 1 THEN CAST(pw.og - pw.sg AS DOUBLE) * 100.0 / CAST(pw.og - 1 AS DOUBLE) END AS att
  FROM grid g JOIN pw ON pw.batch_id = g.batch_id AND pw.cutoff = g.cutoff)
SELECT v.batch_id, v.cutoff, v.velocity AS velocity_sg_per_day, bp.att AS attenuation_pct,
       CASE WHEN v.velocity IS NULL OR bp.att IS NULL THEN NULL
            ELSE bp.hours_in >= 48 AND abs(v.velocity) <= 0.001 AND bp.att < 60 END AS stuck
FROM v JOIN bp ON bp.batch_id = v.batch_id AND bp.cutoff = v.cutoff
