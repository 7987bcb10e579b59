, pw AS (
  SELECT g.batch_id, g.cutoff,
         arg_min(p.sg, p.time_utc) FILTER (WHERE p.sg IS NOT NULL) AS og,
         min(p.time_utc) FILTER (WHERE p.sg IS NOT NULL) AS og_t,
         arg_max(p.sg, p.time_utc) FILTER (WHERE p.sg IS NOT NULL) AS sg,
         arg_max(p.temp, p.time_utc) FILTER (WHERE p.temp IS NOT NULL) AS ptemp
  FROM grid g LEFT JOIN pill p ON p.device_id = g.pill_id AND p.time_utc BETWEEN g.start_date AND g.cutoff
  GROUP BY 1, 2),
cw AS (
  SELECT g.batch_id, g.cutoff, arg_max(c.temp, c.time_utc) FILTER (WHERE c.temp IS NOT NULL) AS ctemp
  FROM grid g LEFT JOIN ctl c ON c.device_id = g.controller_id AND c.time_utc BETWEEN g.start_date AND g.cutoff
  GROUP BY 1, 2)
SELECT g.batch_id, g.cutoff,
       (epoch_us(g.cutoff) - epoch_us(g.start_date)) / 3600000000.0 AS hours_in,
       pw.og, CASE WHEN pw.og_t IS NOT NULL THEN epoch_us(pw.og_t) - epoch_us(g.start_date) <= 86400000000 END AS og_reliable,
       pw.sg,
       CASE WHEN pw.og > 1 THEN CAST(pw.og - pw.sg AS DOUBLE) * 100.0 / CAST(pw.og - 1 AS DOUBLE) END AS attenuation_pct,
       CAST(pw.og - pw.sg AS DOUBLE) * 131.25 AS abv_pct,
       CAST(pw.ptemp - cw.ctemp AS DOUBLE) AS current_gap_c
FROM grid g JOIN pw ON pw.batch_id = g.batch_id AND pw.cutoff = g.cutoff
JOIN cw ON cw.batch_id = g.batch_id AND cw.cutoff = g.cutoff
