, l AS (
  SELECT p.log_id, p.batch_id, p.checked_at, b.start_date, b.pill_id
  FROM phase_log p JOIN bat b ON b.batch_id = p.batch_id WHERE p.checked_at IS NOT NULL),
k AS (
  SELECT p.device_id, p.time_utc, p.sg, f.f0 FROM pill p
  JOIN pill_first f ON f.device_id = p.device_id AND f.time_utc = p.time_utc),
s AS (
  SELECT l.log_id, max(k.time_utc) AS seen FROM l JOIN k ON k.device_id = l.pill_id AND k.time_utc <= l.checked_at
   AND k.f0 <= l.checked_at GROUP BY 1),
w AS (
  SELECT l.log_id, k.time_utc, k.sg, k.f0 <= l.checked_at AS known
  FROM l JOIN k ON k.device_id = l.pill_id AND k.sg IS NOT NULL
   AND k.time_utc BETWEEN greatest(l.start_date, l.checked_at - INTERVAL 24 HOUR) AND l.checked_at),
v AS (
  SELECT log_id, count(*) FILTER (NOT known) AS n_missing,
         CAST(arg_max(sg, time_utc) - arg_min(sg, time_utc) AS DOUBLE)
           / nullif((epoch_us(max(time_utc)) - epoch_us(min(time_utc))) / 86400000000.0, 0) AS velocity_now,
         CAST(arg_max(sg, time_utc) FILTER (known) - arg_min(sg, time_utc) FILTER (known) AS DOUBLE)
           / nullif((epoch_us(max(time_utc) FILTER (known)) - epoch_us(min(time_utc) FILTER (known))) / 86400000000.0, 0)
           AS velocity_then
  FROM w GROUP BY 1)
SELECT l.log_id, l.batch_id, l.checked_at, (epoch_us(l.checked_at) - epoch_us(s.seen)) / 3600000000.0 AS lag_hours,
       coalesce(v.n_missing, 0) AS n_missing, v.velocity_then, v.velocity_now
FROM l LEFT JOIN s ON s.log_id = l.log_id LEFT JOIN v ON v.log_id = l.log_id
