, t AS (
  SELECT device_id, time_utc, CAST(round(target, 1) AS DECIMAL(18,1)) AS target FROM ctl WHERE target IS NOT NULL),
m AS (
  SELECT *, CASE WHEN target IS DISTINCT FROM lag(target) OVER (PARTITION BY device_id ORDER BY time_utc) THEN 1 ELSE 0 END AS new
  FROM t),
n AS (SELECT *, sum(new) OVER (PARTITION BY device_id ORDER BY time_utc) AS run FROM m),
r AS (
  SELECT device_id, run, any_value(target) AS target, min(time_utc) AS from_at, max(time_utc) AS to_at FROM n GROUP BY 1, 2),
q AS (SELECT *, lag(from_at) OVER (PARTITION BY device_id ORDER BY run) AS prev_from FROM r),
c AS (
  SELECT lower(device_id) AS device_id, log_id, changed_at,
         CASE WHEN regexp_full_match(trim(new_value, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
              THEN CAST(round(TRY_CAST(trim(new_value, ' ') AS DECIMAL(38,18)), 1) AS DECIMAL(18,1)) END AS target
  FROM control_log WHERE action = 'set_target_temperature' AND device_id IS NOT NULL AND changed_at IS NOT NULL),
x AS (
  SELECT q.device_id, q.run, c.log_id, c.changed_at FROM q JOIN c ON c.device_id = q.device_id AND c.target = q.target
   AND c.changed_at <= q.to_at AND (q.prev_from IS NULL OR c.changed_at >= q.prev_from)),
b AS (
  SELECT device_id, run, log_id FROM (
    SELECT *, row_number() OVER (PARTITION BY device_id, run ORDER BY changed_at DESC, log_id DESC) AS i FROM x) WHERE i = 1)
SELECT q.device_id, CASE WHEN b.log_id IS NULL THEN 'unlogged' ELSE 'logged' END AS outcome, q.target, q.from_at, q.to_at, b.log_id
FROM q LEFT JOIN b ON b.device_id = q.device_id AND b.run = q.run
UNION ALL
SELECT device_id, 'not_applied', target, NULL, NULL, log_id FROM c WHERE log_id NOT IN (SELECT log_id FROM x)
