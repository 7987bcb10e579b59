, dev AS (SELECT lower(json_extract_string(payload, '$.id')) AS id, json_extract_string(payload, '$.name') AS name, device_type FROM device_feed),
refs AS (
  SELECT 'batches' AS table_name, 'fk_pill' AS rule, CAST(batch_id AS VARCHAR) AS row_key, pill_id AS ref, 'd' AS kind FROM bat
  UNION ALL SELECT 'batches', 'fk_controller', CAST(batch_id AS VARCHAR), controller_id, 'd' FROM bat
  UNION ALL SELECT 'batches', 'fk_recipe', CAST(batch_id AS VARCHAR), recipe_id, 'r' FROM bat
  UNION ALL SELECT 'control_log', 'fk_device', CAST(log_id AS VARCHAR), lower(device_id), 'd' FROM control_log
  UNION ALL SELECT 'phase_log', 'fk_batch', CAST(log_id AS VARCHAR), CAST(batch_id AS VARCHAR), 'b' FROM phase_log
  UNION ALL SELECT 'model_responses', 'fk_batch', CAST(response_id AS VARCHAR), CAST(batch_id AS VARCHAR), 'b' FROM model_responses),
ids AS (
  SELECT DISTINCT id, 'd' AS kind FROM dev WHERE id IS NOT NULL
  UNION ALL SELECT DISTINCT json_extract_string(payload, '$._id'), 'r' FROM recipe_feed
  UNION ALL SELECT DISTINCT CAST(batch_id AS VARCHAR), 'b' FROM batches),
bad AS (
  SELECT table_name, rule, row_key FROM refs
  WHERE ref IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ids WHERE ids.id = refs.ref AND ids.kind = refs.kind)
  UNION ALL SELECT 'device_feed', 'not_null_name', id FROM dev WHERE name IS NULL
  UNION ALL SELECT 'device_feed', 'check_type', id FROM dev WHERE device_type IS NULL OR device_type NOT IN ('pill', 'temp_controller'))
SELECT table_name, rule, row_key, count(*) AS n_rows FROM bad GROUP BY ALL
UNION ALL
SELECT 'pill_telemetry', 'conflict', device_id || '|' || strftime(time_utc, '%Y-%m-%dT%H:%M:%S.%fZ'), count(*)
FROM pill_raw GROUP BY device_id, time_utc
HAVING min(temperature_c) <> max(temperature_c) OR min(gravity) <> max(gravity) OR min(gravity_velocity) <> max(gravity_velocity)
    OR min(battery_percent) <> max(battery_percent) OR min(rssi_dbm) <> max(rssi_dbm)
UNION ALL
SELECT 'controller_telemetry', 'conflict', device_id || '|' || strftime(time_utc, '%Y-%m-%dT%H:%M:%S.%fZ'), count(*)
FROM ctl_raw GROUP BY device_id, time_utc
HAVING min(temperature_c) <> max(temperature_c) OR min(target_temperature_c) <> max(target_temperature_c) OR min(rssi_dbm) <> max(rssi_dbm)
