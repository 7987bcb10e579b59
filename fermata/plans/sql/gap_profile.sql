, rng AS (
  SELECT batch_id, pill_id, controller_id, start_date, status,
         lead(start_date) OVER (PARTITION BY pill_id ORDER BY start_date, batch_id) AS next_start
  FROM bat WHERE pill_id IS NOT NULL),
br AS (
  SELECT r.*, p.time_utc, p.temp, p.sg, p.battery
  FROM rng r, u JOIN pill p ON p.device_id = r.pill_id AND p.time_utc >= r.start_date
   AND ((r.next_start IS NULL AND p.time_utc <= u.u) OR p.time_utc < r.next_start)),
prev AS (
  SELECT br.*, c.time_utc AS pt, c.temp AS ptemp, c.target AS ptarget
  FROM br ASOF LEFT JOIN ctl c ON c.device_id = br.controller_id AND c.time_utc <= br.time_utc),
nx AS (
  SELECT prev.*, c.time_utc AS nt, c.temp AS ntemp, c.target AS ntarget
  FROM prev ASOF LEFT JOIN ctl c ON c.device_id = prev.controller_id AND c.time_utc > prev.time_utc),
ch AS (
  SELECT batch_id, temp,
         (nt IS NOT NULL AND (pt IS NULL OR epoch_us(nt) - epoch_us(time_utc) < epoch_us(time_utc) - epoch_us(pt))) AS use_next,
         ptemp, ptarget, ntemp, ntarget
  FROM nx),
g AS (
  SELECT batch_id,
         CAST(round(CASE WHEN use_next THEN ntarget ELSE ptarget END, 1) AS DECIMAL(18,1)) AS target_level,
         CAST(temp - CASE WHEN use_next THEN ntemp ELSE ptemp END AS DOUBLE) AS gap
  FROM ch)
SELECT batch_id, target_level, count(*) AS n_points, avg(gap) AS mean_gap_c, stddev_samp(gap) AS sd_gap_c
FROM g WHERE gap IS NOT NULL GROUP BY 1, 2
