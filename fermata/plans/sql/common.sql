-- Shared definitions: the default grid end, cleaned readings (first delivery wins, per measure
-- the largest non-null value among the earliest rows), batches with lower-cased device ids and
-- the default daily grid.
u AS (SELECT max(time_utc) AS u FROM pill_telemetry),
pill_raw AS (
  SELECT lower(device_id) AS device_id, time_utc, fetched_at, temperature_c, gravity,
         gravity_velocity, battery_percent, rssi_dbm
  FROM pill_telemetry),
pill_first AS (SELECT device_id, time_utc, min(fetched_at) AS f0 FROM pill_raw GROUP BY 1, 2),
pill AS (
  SELECT r.device_id, r.time_utc,
         CAST(max(r.temperature_c) AS DECIMAL(18,13)) AS temp,
         CAST(round(CAST(max(r.gravity) AS DECIMAL(30,16)) * 0.001, 13) AS DECIMAL(18,13)) AS sg,
         CAST(max(r.gravity_velocity) AS DECIMAL(18,13)) AS velocity,
         CAST(max(r.battery_percent) AS DECIMAL(18,13)) AS battery,
         CAST(max(r.rssi_dbm) AS DECIMAL(18,13)) AS rssi
  FROM pill_raw r
  JOIN pill_first f ON r.device_id = f.device_id AND r.time_utc = f.time_utc AND r.fetched_at = f.f0
  GROUP BY 1, 2),
ctl_raw AS (
  SELECT lower(device_id) AS device_id, time_utc, fetched_at, temperature_c, target_temperature_c,
         rssi_dbm
  FROM controller_telemetry),
ctl_first AS (SELECT device_id, time_utc, min(fetched_at) AS f0 FROM ctl_raw GROUP BY 1, 2),
ctl AS (
  SELECT r.device_id, r.time_utc,
         CAST(max(r.temperature_c) AS DECIMAL(18,13)) AS temp,
         CAST(max(r.target_temperature_c) AS DECIMAL(18,13)) AS target,
         CAST(max(r.rssi_dbm) AS DECIMAL(18,13)) AS rssi
  FROM ctl_raw r
  JOIN ctl_first f ON r.device_id = f.device_id AND r.time_utc = f.time_utc AND r.fetched_at = f.f0
  GROUP BY 1, 2),
bat AS (
  SELECT batch_id, start_date, lower(pill_device_id) AS pill_id,
         lower(temp_controller_device_id) AS controller_id, status, beer_name, recipe_id
  FROM batches),
grid AS (
  SELECT batch_id, start_date, pill_id, controller_id,
         start_date + to_microseconds(k * 86400000000) AS cutoff
  FROM (SELECT b.*, unnest(generate_series(0, (epoch_us(u.u) - epoch_us(b.start_date)) // 86400000000)) AS k
        FROM bat b, u WHERE b.start_date <= u.u)),
dev_rows AS (
  SELECT lower(json_extract_string(payload, '$.id')) AS device_id,
         json_extract_string(payload, '$.name') AS device_name, device_type,
         CASE WHEN device_type = 'pill' THEN lower(json_extract_string(payload, '$.pairedDeviceId')) END
           AS paired_device_id,
         CASE WHEN device_type <> 'pill'
              THEN TRY_CAST(trim(json_extract_string(payload, '$.targetTemperature')) AS DOUBLE) END
           AS target_temperature_c,
         synced_at AS last_synced_at, payload AS raw_data
  FROM device_feed
  WHERE json_extract_string(payload, '$.id') IS NOT NULL AND device_type IN ('pill', 'temp_controller')),
devices AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY last_synced_at DESC, raw_data DESC) AS rn
    FROM dev_rows) WHERE rn = 1),
recipe_rows AS (
  SELECT json_extract_string(payload, '$._id') AS recipe_id, json_extract_string(payload, '$.name') AS name,
         json_extract_string(payload, '$.style.name') AS style_name,
         TRY_CAST(trim(json_extract_string(payload, '$.og')) AS DECIMAL(18,13)) AS og,
         TRY_CAST(trim(json_extract_string(payload, '$.fg')) AS DECIMAL(18,13)) AS fg,
         json_extract_string(payload, '$.yeasts[0].name') AS yeast_name,
         TRY_CAST(trim(json_extract_string(payload, '$.fermentation.steps[0].stepTemp')) AS DECIMAL(18,13))
           AS fermentation_temp_c,
         synced_at AS last_synced_at, payload AS raw_data
  FROM recipe_feed),
recipes AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY recipe_id ORDER BY last_synced_at DESC, raw_data DESC) AS rn
    FROM recipe_rows WHERE recipe_id IS NOT NULL AND name IS NOT NULL) WHERE rn = 1),
yeast_rows AS (
  SELECT json_extract_string(payload, '$._id') AS yeast_id, json_extract_string(payload, '$.name') AS name,
         json_extract_string(payload, '$.laboratory') AS laboratory,
         json_extract_string(payload, '$.productId') AS product_id,
         TRY_CAST(trim(json_extract_string(payload, '$.minTemp')) AS DECIMAL(18,13)) AS min_temp_c,
         TRY_CAST(trim(json_extract_string(payload, '$.maxTemp')) AS DECIMAL(18,13)) AS max_temp_c,
         TRY_CAST(trim(json_extract_string(payload, '$.attenuation')) AS DECIMAL(18,13)) AS attenuation,
         TRY_CAST(trim(json_extract_string(payload, '$.minAttenuation')) AS DECIMAL(18,13)) AS min_attenuation,
         TRY_CAST(trim(json_extract_string(payload, '$.maxAttenuation')) AS DECIMAL(18,13)) AS max_attenuation,
         json_extract_string(payload, '$.flocculation') AS flocculation,
         json_extract_string(payload, '$.bestFor') AS best_for,
         synced_at AS last_synced_at, payload AS raw_data
  FROM yeast_feed),
yeasts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY yeast_id ORDER BY last_synced_at DESC, raw_data DESC) AS rn
    FROM yeast_rows WHERE yeast_id IS NOT NULL AND name IS NOT NULL) WHERE rn = 1)
