, pills AS (
  SELECT trim(device_name) AS nm, min(device_id) AS device_id FROM devices
  WHERE device_type = 'pill' AND device_name IS NOT NULL GROUP BY 1),
rc AS (
  SELECT c.command_id, p.device_id AS pill_id, d.paired_device_id AS controller_id
  FROM fermenter_commands c LEFT JOIN pills p ON p.nm = trim(c.pill)
  LEFT JOIN devices d ON d.device_id = p.device_id),
byname AS (SELECT lower(trim(name)) AS k, min(recipe_id) AS recipe_id FROM recipes GROUP BY 1),
cmd AS (
  SELECT c.command_id, c.action, c.issued_at, c.date, rc.pill_id, rc.controller_id, b.recipe_id
  FROM fermenter_commands c JOIN rc ON rc.command_id = c.command_id
  LEFT JOIN byname b ON b.k = lower(trim(c.recipe))),
ev AS (SELECT * FROM cmd WHERE action IN ('start', 'stop', 'set_temp') AND pill_id IS NOT NULL),
seed AS (
  SELECT pill_id, count(*) AS n, min(batch_id) AS b FROM bat
  WHERE status = 'active' AND pill_id IS NOT NULL GROUP BY 1),
st AS (
  SELECT e.command_id, e.pill_id,
         (SELECT max(x.command_id) FROM ev x
          WHERE x.pill_id = e.pill_id AND x.action = 'stop' AND x.command_id < e.command_id) AS last_stop
  FROM ev e),
st2 AS (
  SELECT st.*,
         (SELECT min(x.command_id) FROM ev x
          WHERE x.pill_id = st.pill_id AND x.action = 'start' AND x.command_id < st.command_id
            AND (st.last_stop IS NULL OR x.command_id > st.last_stop)) AS creator
  FROM st),
act AS (
  SELECT st2.command_id,
         CASE WHEN st2.last_stop IS NULL AND coalesce(seed.n, 0) > 0 THEN seed.n
              WHEN st2.creator IS NOT NULL THEN 1 ELSE 0 END AS n_active,
         CASE WHEN st2.last_stop IS NULL AND coalesce(seed.n, 0) > 0 THEN seed.b ELSE st2.creator END AS active_batch
  FROM st2 LEFT JOIN seed ON seed.pill_id = st2.pill_id)
SELECT c.command_id, c.pill_id, coalesce(a.n_active, 0) AS n_stopped,
       CASE WHEN c.pill_id IS NULL THEN 'unknown_pill' WHEN coalesce(a.n_active, 0) > 0 THEN 'stopped'
            ELSE 'not_found' END AS outcome
FROM cmd c LEFT JOIN act a ON a.command_id = c.command_id
WHERE c.action = 'stop'
