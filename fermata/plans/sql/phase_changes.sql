, k AS (
  SELECT log_id, batch_id, checked_at, replace(lower(trim(detected_phase)), ' ', '_') AS ph
  FROM phase_log WHERE batch_id IN (SELECT batch_id FROM batches)),
kept AS (SELECT * FROM k WHERE ph IN ('lag', 'active_ferment', 'high_krausen', 'slowing_ferment', 'fg_stable', 'diacetyl_rest', 'cold_crash')),
c AS (
  SELECT batch_id, checked_at, ph,
         coalesce(lag(ph) OVER (PARTITION BY batch_id ORDER BY checked_at, log_id), 'lag') AS from_phase
  FROM kept)
SELECT batch_id, checked_at AS changed_at, from_phase, ph AS to_phase FROM c WHERE from_phase <> ph
