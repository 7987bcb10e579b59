, g AS (
  SELECT p.log_id, p.batch_id, p.checked_at, CAST(p.gravity_sg AS DOUBLE) AS sg, b.status, r.style_name,
         (epoch_us(p.checked_at) - epoch_us(b.start_date)) // 86400000000 AS day_in
  FROM phase_log p JOIN batches b ON b.batch_id = p.batch_id LEFT JOIN recipes r ON r.recipe_id = b.recipe_id
  WHERE p.gravity_sg IS NOT NULL AND p.checked_at >= b.start_date),
o AS (
  SELECT batch_id, sg AS og FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY checked_at, log_id) AS i FROM g) WHERE i = 1),
d AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_id, day_in ORDER BY checked_at DESC, log_id) AS i FROM g) WHERE i = 1),
a AS (
  SELECT d.batch_id, d.day_in, d.status, d.style_name,
         CASE WHEN o.og > 1 THEN 100 * (o.og - d.sg) / (o.og - 1) END AS attenuation_pct
  FROM d JOIN o ON o.batch_id = d.batch_id)
SELECT a.batch_id, a.day_in, a.style_name, a.attenuation_pct, count(p.batch_id) AS n_peers,
       quantile_cont(p.attenuation_pct, 0.5) AS peer_median_pct
FROM a LEFT JOIN a p ON p.style_name = a.style_name AND p.day_in = a.day_in AND p.batch_id <> a.batch_id
 AND p.status = 'done' AND p.attenuation_pct IS NOT NULL
GROUP BY ALL
