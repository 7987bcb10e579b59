, rng AS (
  SELECT batch_id, pill_id, controller_id, start_date, status,
         lead(start_date) OVER (PARTITION BY pill_id ORDER BY start_date, batch_id) AS next_start
  FROM bat WHERE pill_id IS NOT NULL),
br AS (
  SELECT r.*, p.time_utc, p.temp, p.sg, p.battery
  FROM rng r, u JOIN pill p ON p.device_id = r.pill_id AND p.time_utc >= r.start_date
   AND ((r.next_start IS NULL AND p.time_utc <= u.u) OR p.time_utc < r.next_start)),
per AS (
  SELECT pill_id AS device_id, count(*) AS n_batches, min(start_date) AS first_start,
         max(start_date) AS last_start
  FROM bat WHERE pill_id IS NOT NULL GROUP BY 1),
tot AS (SELECT device_id, count(*) AS n FROM pill GROUP BY 1),
ins AS (SELECT pill_id AS device_id, count(*) AS n FROM br GROUP BY 1)
SELECT per.device_id, per.n_batches, per.first_start, per.last_start, coalesce(tot.n, 0) AS n_readings,
       coalesce(tot.n, 0) - coalesce(ins.n, 0) AS n_readings_outside
FROM per LEFT JOIN tot ON tot.device_id = per.device_id LEFT JOIN ins ON ins.device_id = per.device_id
