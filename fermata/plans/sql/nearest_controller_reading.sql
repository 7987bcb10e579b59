, lastp AS (
  SELECT g.batch_id, g.cutoff, g.pill_id, g.controller_id, max(p.time_utc) AS last_t
  FROM grid g JOIN pill p ON p.device_id = g.pill_id AND p.time_utc <= g.cutoff
  GROUP BY ALL),
l AS (
  SELECT x.batch_id, x.cutoff, x.controller_id, p.time_utc AS pill_time, p.temp AS pill_temp
  FROM lastp x JOIN pill p ON p.device_id = x.pill_id
   AND p.time_utc BETWEEN x.last_t - INTERVAL 48 HOUR AND x.cutoff
  WHERE x.controller_id IS NOT NULL),
prev AS (
  SELECT l.*, c.time_utc AS pt, c.temp AS ptemp, c.target AS ptarget
  FROM l ASOF LEFT JOIN ctl c ON c.device_id = l.controller_id AND c.time_utc <= l.pill_time),
nxt AS (
  SELECT prev.*, c.time_utc AS nt, c.temp AS ntemp, c.target AS ntarget
  FROM prev ASOF LEFT JOIN ctl c ON c.device_id = prev.controller_id AND c.time_utc > prev.pill_time),
pairs0 AS (
  SELECT batch_id, cutoff, pill_time, pill_temp,
         (nt IS NOT NULL AND nt <= cutoff
          AND (pt IS NULL OR epoch_us(nt) - epoch_us(pill_time) < epoch_us(pill_time) - epoch_us(pt))) AS use_next,
         pt, ptemp, ptarget, nt, ntemp, ntarget
  FROM nxt),
chosen AS (
  SELECT batch_id, cutoff, pill_time, pill_temp,
         CASE WHEN use_next THEN nt ELSE pt END AS ct,
         CASE WHEN use_next THEN ntemp ELSE ptemp END AS ctemp,
         CASE WHEN use_next THEN ntarget ELSE ptarget END AS ctarget
  FROM pairs0)
SELECT batch_id, cutoff, pill_time, ct AS controller_time, ctemp AS controller_temp,
       ctarget AS controller_target
FROM chosen WHERE ct IS NOT NULL
