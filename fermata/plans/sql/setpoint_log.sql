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
  FROM st2 LEFT JOIN seed ON seed.pill_id = st2.pill_id),
seedc AS (
  SELECT pill_id, arg_min(controller_id, batch_id) AS ctl FROM bat
  WHERE status = 'active' AND pill_id IS NOT NULL GROUP BY 1),
ac AS (
  SELECT a.command_id, a.n_active, a.active_batch,
         CASE WHEN st2.last_stop IS NULL AND coalesce(seed.n, 0) > 0 THEN seedc.ctl ELSE cr.controller_id END AS ctl
  FROM act a JOIN st2 ON st2.command_id = a.command_id
  LEFT JOIN seed ON seed.pill_id = st2.pill_id LEFT JOIN seedc ON seedc.pill_id = st2.pill_id
  LEFT JOIN cmd cr ON cr.command_id = st2.creator),
s AS (
  SELECT f.command_id, f.issued_at, f.user_id, f.target, f.remark, c.pill_id, ac.n_active, ac.active_batch, ac.ctl
  FROM fermenter_commands f JOIN cmd c ON c.command_id = f.command_id
  LEFT JOIN ac ON ac.command_id = f.command_id
  WHERE f.action = 'set_temp'),
o AS (
  SELECT s.*, x.target AS old_target
  FROM s ASOF LEFT JOIN ctl x ON x.device_id = s.ctl AND x.time_utc <= s.issued_at),
r AS (
  SELECT *, CASE WHEN pill_id IS NULL THEN 'unknown_pill' WHEN coalesce(n_active, 0) = 0 THEN 'no_batch'
                 WHEN ctl IS NULL THEN 'no_controller' ELSE 'logged' END AS outcome
  FROM o)
SELECT command_id, outcome, CASE WHEN coalesce(n_active, 0) > 0 THEN active_batch END AS batch_id,
       CASE WHEN outcome = 'logged' THEN ctl END AS device_id,
       CASE WHEN outcome = 'logged' THEN 'set_target_temperature' END AS action,
       CASE WHEN outcome = 'logged' THEN CAST(old_target AS VARCHAR) END AS old_value,
       CASE WHEN outcome = 'logged' THEN CAST(target AS VARCHAR) END AS new_value,
       CASE WHEN outcome = 'logged' THEN CAST(user_id AS VARCHAR) END AS changed_by,
       CASE WHEN outcome = 'logged' THEN remark END AS remark,
       CASE WHEN outcome = 'logged' THEN issued_at END AS changed_at
FROM r
