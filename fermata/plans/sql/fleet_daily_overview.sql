, days AS (
  SELECT CAST(unnest(generate_series(CAST(timezone('UTC', min(time_utc)) AS DATE),
                                     CAST(timezone('UTC', max(time_utc)) AS DATE), INTERVAL 1 DAY)) AS DATE) AS day
  FROM pill_telemetry),
ps AS (
  SELECT CAST(timezone('UTC', time_utc) AS DATE) AS day, count(DISTINCT device_id) AS n_pills,
         count(*) AS n_pill_readings
  FROM pill GROUP BY 1),
cs AS (
  SELECT CAST(timezone('UTC', time_utc) AS DATE) AS day, count(DISTINCT lower(device_id)) AS n_controllers
  FROM controller_telemetry GROUP BY 1),
bs AS (SELECT CAST(timezone('UTC', start_date) AS DATE) AS day, count(*) AS n FROM batches GROUP BY 1),
ss AS (
  SELECT CAST(timezone('UTC', issued_at) AS DATE) AS day, count(*) AS n
  FROM fermenter_commands WHERE action = 'stop' GROUP BY 1),
lb AS (
  SELECT device_id, CAST(timezone('UTC', time_utc) AS DATE) AS day, arg_max(battery, time_utc) AS b
  FROM pill WHERE battery IS NOT NULL GROUP BY 1, 2),
ls AS (SELECT day, count(*) AS n FROM lb WHERE b < 30 GROUP BY 1)
SELECT d.day, coalesce(ps.n_pills, 0) AS n_pills, coalesce(cs.n_controllers, 0) AS n_controllers,
       coalesce(ps.n_pill_readings, 0) AS n_pill_readings, coalesce(bs.n, 0) AS n_batches_started,
       coalesce(ss.n, 0) AS n_stop_commands, coalesce(ls.n, 0) AS n_low_battery
FROM days d
LEFT JOIN ps ON ps.day = d.day LEFT JOIN cs ON cs.day = d.day LEFT JOIN bs ON bs.day = d.day
LEFT JOIN ss ON ss.day = d.day LEFT JOIN ls ON ls.day = d.day
