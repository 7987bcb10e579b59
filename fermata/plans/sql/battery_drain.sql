, rng AS (
  SELECT batch_id, pill_id, controller_id, start_date, status,
         lead(start_date) OVER (PARTITION BY pill_id ORDER BY start_date, batch_id) AS next_start
  FROM bat WHERE pill_id IS NOT NULL),
br AS (
  SELECT r.*, p.time_utc, p.temp, p.sg, p.battery
  FROM rng r, u JOIN pill p ON p.device_id = r.pill_id AND p.time_utc >= r.start_date
   AND ((r.next_start IS NULL AND p.time_utc <= u.u) OR p.time_utc < r.next_start)),
a AS (
  SELECT batch_id, arg_min(battery, time_utc) AS f, arg_max(battery, time_utc) AS l, count(*) AS n,
         (epoch_us(max(time_utc)) - epoch_us(min(time_utc))) / 86400000000.0 AS days
  FROM br WHERE battery IS NOT NULL GROUP BY 1),
d AS (
  SELECT r.batch_id, a.f, a.l,
         CASE WHEN a.n >= 2 AND a.days > 0 THEN CAST(a.f - a.l AS DOUBLE) / a.days END AS drain
  FROM rng r LEFT JOIN a ON a.batch_id = r.batch_id)
SELECT batch_id, f AS first_battery, l AS last_battery, drain AS drain_pct_per_day,
       CASE WHEN drain > 0 THEN CAST(l AS DOUBLE) / drain END AS days_left
FROM d
