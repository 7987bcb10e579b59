, k AS (
  SELECT log_id, batch_id, checked_at, replace(lower(trim(detected_phase)), ' ', '_') AS ph
  FROM phase_log WHERE batch_id IN (SELECT batch_id FROM batches)),
kept AS (SELECT * FROM k WHERE ph IN ('lag', 'active_ferment', 'high_krausen', 'slowing_ferment', 'fg_stable', 'diacetyl_rest', 'cold_crash')),
r AS (
  SELECT *, CASE WHEN lag(ph) OVER w IS NULL OR lag(ph) OVER w <> ph THEN 1 ELSE 0 END AS nw
  FROM kept WINDOW w AS (PARTITION BY batch_id ORDER BY checked_at, log_id)),
g AS (
  SELECT *, sum(nw) OVER (PARTITION BY batch_id ORDER BY checked_at, log_id ROWS UNBOUNDED PRECEDING) AS run
  FROM r),
runs AS (
  SELECT batch_id, any_value(ph) AS phase, min(checked_at) AS from_at, max(checked_at) AS to_at
  FROM g GROUP BY batch_id, run),
d AS (
  SELECT runs.*, (epoch_us(to_at) - epoch_us(from_at)) / 3600000000.0 AS h FROM runs
  WHERE batch_id IN (SELECT batch_id FROM batches WHERE status = 'done'))
SELECT phase, count(DISTINCT batch_id) AS n_batches, count(*) AS n_runs, avg(h) AS mean_hours, max(h) AS max_hours
FROM d GROUP BY phase
