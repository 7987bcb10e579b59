, nrows AS (
  SELECT DISTINCT lower(json_extract_string(payload, '$.id')) AS device_id,
         json_extract_string(payload, '$.name') AS device_name, synced_at
  FROM device_feed
  WHERE json_extract_string(payload, '$.id') IS NOT NULL AND json_extract_string(payload, '$.name') IS NOT NULL),
r AS (
  SELECT *, CASE WHEN lag(device_name) OVER w IS NULL OR lag(device_name) OVER w <> device_name THEN 1 ELSE 0 END AS nw
  FROM nrows WINDOW w AS (PARTITION BY device_id ORDER BY synced_at, device_name)),
g AS (
  SELECT *, sum(nw) OVER (PARTITION BY device_id ORDER BY synced_at, device_name ROWS UNBOUNDED PRECEDING) AS run
  FROM r),
runs AS (SELECT device_id, run, any_value(device_name) AS device_name, min(synced_at) AS valid_from FROM g GROUP BY 1, 2)
SELECT device_id, device_name, valid_from, lead(valid_from) OVER (PARTITION BY device_id ORDER BY run) AS valid_to
FROM runs
