, yb AS (
  SELECT lower(trim(name)) AS k, arg_min(yeast_id, yeast_id) AS yeast_id FROM yeasts GROUP BY 1),
y AS (SELECT yb.k, yeasts.* FROM yb JOIN yeasts ON yeasts.yeast_id = yb.yeast_id), rng AS (
  SELECT batch_id, pill_id, controller_id, start_date, status,
         lead(start_date) OVER (PARTITION BY pill_id ORDER BY start_date, batch_id) AS next_start
  FROM bat WHERE pill_id IS NOT NULL),
br AS (
  SELECT r.*, p.time_utc, p.temp
  FROM rng r, u JOIN pill p ON p.device_id = r.pill_id AND p.time_utc >= r.start_date
   AND ((r.next_start IS NULL AND p.time_utc <= u.u) OR p.time_utc < r.next_start)),
rcx AS (
  SELECT b.batch_id, y.min_temp_c, y.max_temp_c
  FROM batches b LEFT JOIN recipes r ON r.recipe_id = b.recipe_id
  LEFT JOIN y ON y.k = lower(trim(r.yeast_name))),
x AS (
  SELECT batch_id, temp FROM br
  WHERE temp IS NOT NULL AND epoch_us(time_utc) - epoch_us(start_date) <= 604800000000)
SELECT rcx.batch_id, rcx.min_temp_c AS yeast_min_temp_c, rcx.max_temp_c AS yeast_max_temp_c,
       count(x.temp) AS n_readings,
       CASE WHEN rcx.min_temp_c IS NOT NULL THEN count(x.temp) FILTER (WHERE x.temp < rcx.min_temp_c) END AS n_below,
       CASE WHEN rcx.max_temp_c IS NOT NULL THEN count(x.temp) FILTER (WHERE x.temp > rcx.max_temp_c) END AS n_above
FROM rcx LEFT JOIN x ON x.batch_id = rcx.batch_id
GROUP BY rcx.batch_id, rcx.min_temp_c, rcx.max_temp_c
