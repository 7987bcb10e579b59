SELECT g.batch_id, g.cutoff, max(p.time_utc) AS pill_last_at,
       (epoch_us(g.cutoff) - epoch_us(max(p.time_utc))) / 3600000000.0 AS pill_stale_hours
FROM grid g LEFT JOIN pill p ON p.device_id = g.pill_id AND p.time_utc <= g.cutoff
GROUP BY g.batch_id, g.cutoff
