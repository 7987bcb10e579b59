, rng AS (
  SELECT batch_id, pill_id, start_date,
         lead(start_date) OVER (PARTITION BY pill_id ORDER BY start_date, batch_id) AS next_start
  FROM bat WHERE pill_id IS NOT NULL),
done AS (
  SELECT b.batch_id, b.beer_name, b.pill_id, b.controller_id, b.start_date, r.next_start
  FROM bat b LEFT JOIN rng r ON r.batch_id = b.batch_id WHERE b.status = 'done'),
br AS (
  SELECT d.batch_id, p.time_utc, p.sg
  FROM done d, u JOIN pill p ON p.device_id = d.pill_id AND p.time_utc >= d.start_date
   AND ((d.next_start IS NULL AND p.time_utc <= u.u) OR p.time_utc < d.next_start)),
rd AS (
  SELECT batch_id, arg_min(sg, time_utc) FILTER (WHERE sg IS NOT NULL) AS og,
         arg_max(sg, time_utc) FILTER (WHERE sg IS NOT NULL) AS fg, max(time_utc) AS last_t
  FROM br GROUP BY 1),
sc AS (
  SELECT d.batch_id, count(*) AS n
  FROM done d, u JOIN control_log c ON lower(c.device_id) = d.controller_id
   AND c.action = 'set_target_temperature' AND c.changed_at >= d.start_date
   AND ((d.next_start IS NULL AND c.changed_at <= u.u) OR c.changed_at < d.next_start)
  GROUP BY 1),
k AS (
  SELECT log_id, batch_id, checked_at, replace(lower(trim(detected_phase)), ' ', '_') AS ph
  FROM phase_log WHERE batch_id IN (SELECT batch_id FROM batches)),
kept AS (SELECT * FROM k WHERE ph IN ('lag', 'active_ferment', 'high_krausen', 'slowing_ferment', 'fg_stable',
                                      'diacetyl_rest', 'cold_crash')),
r AS (
  SELECT *, CASE WHEN lag(ph) OVER w IS NULL OR lag(ph) OVER w <> ph THEN 1 ELSE 0 END AS nw
  FROM kept WINDOW w AS (PARTITION BY batch_id ORDER BY checked_at, log_id)),
runs AS (
  SELECT batch_id, any_value(ph) AS ph, min(checked_at) AS from_at
  FROM (SELECT *, sum(nw) OVER (PARTITION BY batch_id ORDER BY checked_at, log_id ROWS UNBOUNDED PRECEDING) AS run
        FROM r) GROUP BY batch_id, run),
rs AS (SELECT batch_id, count(*) AS n_runs, arg_max(ph, from_at) AS final_phase FROM runs GROUP BY 1),
summ AS (SELECT d.batch_id, rd.og, rd.fg FROM done d LEFT JOIN rd ON rd.batch_id = d.batch_id),
yb AS (
  SELECT lower(trim(name)) AS k, arg_min(yeast_id, yeast_id) AS yeast_id FROM yeasts GROUP BY 1),
y AS (SELECT yb.k, yeasts.* FROM yb JOIN yeasts ON yeasts.yeast_id = yb.yeast_id),
ctx AS (
  SELECT b.batch_id, y.min_attenuation, y.max_attenuation
  FROM batches b LEFT JOIN recipes r ON r.recipe_id = b.recipe_id
  LEFT JOIN y ON y.k = lower(trim(r.yeast_name))),
a AS (
  SELECT s.batch_id, CASE WHEN s.og > 1 THEN CAST(s.og - s.fg AS DOUBLE) * 100.0 / CAST(s.og - 1 AS DOUBLE) END AS att,
         c.min_attenuation, c.max_attenuation
  FROM summ s LEFT JOIN ctx c ON c.batch_id = s.batch_id)
SELECT batch_id, att AS attenuation_pct, min_attenuation AS yeast_min_attenuation,
       max_attenuation AS yeast_max_attenuation,
       CASE WHEN min_attenuation IS NOT NULL AND max_attenuation IS NOT NULL AND att IS NOT NULL
            THEN CAST(min_attenuation AS DOUBLE) <= att AND att <= CAST(max_attenuation AS DOUBLE) END AS within_range,
       CASE WHEN min_attenuation IS NOT NULL AND att IS NOT NULL
            THEN greatest(CAST(min_attenuation AS DOUBLE) - att, 0.0) END AS shortfall_pct
FROM a
