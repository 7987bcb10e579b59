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
parsed AS (
  SELECT command_id,
         CASE WHEN regexp_full_match(date, '(\d{1,2})/(\d{1,2})/(\d{4})\s+(\d{1,2}):(\d{2})')
              THEN try_strptime(regexp_replace(date, '\s+', ' ', 'g'), '%d/%m/%Y %H:%M') END AS local_t
  FROM fermenter_commands),
sb AS (
SELECT c.command_id,
       CASE WHEN c.pill_id IS NULL THEN 'unknown_pill' WHEN a.n_active > 0 THEN 'already_active'
            ELSE 'created' END AS outcome,
       CASE WHEN a.n_active > 0 THEN a.active_batch WHEN c.pill_id IS NOT NULL THEN c.command_id END AS batch_id,
       c.pill_id, c.controller_id,
       CASE WHEN c.pill_id IS NOT NULL AND a.n_active = 0
            THEN coalesce(timezone('UTC', p.local_t - INTERVAL 7 HOUR), c.issued_at) END AS start_date,
       CASE WHEN c.pill_id IS NOT NULL AND a.n_active = 0 THEN p.local_t IS NULL END AS date_defaulted,
       c.recipe_id
FROM cmd c LEFT JOIN act a ON a.command_id = c.command_id JOIN parsed p ON p.command_id = c.command_id
WHERE c.action = 'start'),
stop_pills AS (SELECT DISTINCT pill_id FROM cmd WHERE action = 'stop' AND pill_id IS NOT NULL),
last_stop AS (SELECT pill_id, max(command_id) AS ls FROM cmd WHERE action = 'stop' AND pill_id IS NOT NULL GROUP BY 1),
old AS (
  SELECT b.batch_id, b.pill_device_id, b.temp_controller_device_id, b.start_date, b.beer_name, b.recipe_id,
         CASE WHEN b.status = 'active' AND lower(b.pill_device_id) IN (SELECT pill_id FROM stop_pills)
              THEN 'done' ELSE b.status END AS status,
         b.current_phase
  FROM batches b),
new AS (
  SELECT s.batch_id, s.pill_id AS pill_device_id, s.controller_id AS temp_controller_device_id, s.start_date,
         f.beer AS beer_name, s.recipe_id,
         CASE WHEN l.ls > s.batch_id THEN 'done' ELSE 'active' END AS status, 'lag' AS current_phase
  FROM sb s JOIN fermenter_commands f ON f.command_id = s.command_id
  LEFT JOIN last_stop l ON l.pill_id = s.pill_id
  WHERE s.outcome = 'created')
SELECT * FROM old UNION ALL SELECT * FROM new
