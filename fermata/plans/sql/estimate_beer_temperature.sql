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
, pairs AS (
  SELECT batch_id, cutoff, pill_time, pill_temp, ctemp, ctarget,
         pill_temp - lag(pill_temp) OVER (PARTITION BY batch_id, cutoff ORDER BY pill_time) AS d
  FROM chosen WHERE ct IS NOT NULL),
cur AS (
  SELECT g.batch_id, g.cutoff, arg_max_null(c.target, c.time_utc) AS cur_target
  FROM grid g JOIN ctl c ON c.device_id = g.controller_id AND c.time_utc <= g.cutoff
  GROUP BY 1, 2),
kept AS (
  SELECT p.batch_id, p.cutoff, CAST(p.pill_temp - p.ctemp AS DOUBLE) AS gap
  FROM pairs p JOIN cur ON cur.batch_id = p.batch_id AND cur.cutoff = p.cutoff
  WHERE abs(p.d) < 0.15 AND round(p.ctarget, 1) = round(cur.cur_target, 1)),
agg AS (SELECT batch_id, cutoff, avg(gap) AS g, count(*) AS n, stddev_samp(gap) AS sd FROM kept GROUP BY 1, 2),
fb AS (
  SELECT g.batch_id, g.cutoff, a.g AS fallback_gap_c, coalesce(a.n, 0) AS fallback_gap_points
  FROM grid g LEFT JOIN agg a ON a.batch_id = g.batch_id AND a.cutoff = g.cutoff),
st AS (
  SELECT g.batch_id, g.cutoff, (epoch_us(g.cutoff) - epoch_us(max(p.time_utc))) / 3600000000.0 AS h
  FROM grid g LEFT JOIN pill p ON p.device_id = g.pill_id AND p.time_utc <= g.cutoff
  GROUP BY g.batch_id, g.cutoff),
ct AS (
  SELECT g.batch_id, g.cutoff, arg_max_null(c.temp, c.time_utc) AS ctemp
  FROM grid g LEFT JOIN ctl c ON c.device_id = g.controller_id AND c.time_utc <= g.cutoff
  GROUP BY g.batch_id, g.cutoff)
SELECT st.batch_id, st.cutoff, coalesce(st.h > 2, false) AS pill_is_stale, st.h AS pill_stale_hours,
       CASE WHEN coalesce(st.h > 2, false) AND fb.fallback_gap_points >= 3 AND ct.ctemp IS NOT NULL
                 AND fb.fallback_gap_c IS NOT NULL
            THEN CAST(ct.ctemp AS DOUBLE) + fb.fallback_gap_c END AS estimated_beer_temp_c
FROM st JOIN fb ON fb.batch_id = st.batch_id AND fb.cutoff = st.cutoff
JOIN ct ON ct.batch_id = st.batch_id AND ct.cutoff = st.cutoff
