, b AS (SELECT * FROM bat WHERE pill_id IS NOT NULL AND controller_id IS NOT NULL)
SELECT b.batch_id, p.time_utc AS pill_time, c.time_utc AS controller_time,
       CAST(p.temp - c.temp AS DECIMAL(18,13)) AS gap_c
FROM b CROSS JOIN u
JOIN pill p ON p.device_id = b.pill_id AND p.time_utc BETWEEN b.start_date AND u.u
JOIN ctl c ON c.device_id = b.controller_id
 AND c.time_utc BETWEEN p.time_utc - INTERVAL 10 MINUTE AND p.time_utc + INTERVAL 10 MINUTE
