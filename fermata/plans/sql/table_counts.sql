SELECT 'devices' AS table_name, count(DISTINCT lower(json_extract_string(payload, '$.id'))) AS row_count FROM device_feed
UNION ALL SELECT 'recipes', count(DISTINCT json_extract_string(payload, '$._id')) FROM recipe_feed
UNION ALL SELECT 'yeasts', count(DISTINCT json_extract_string(payload, '$._id')) FROM yeast_feed
UNION ALL SELECT 'batches', count(*) FROM batches
UNION ALL SELECT 'phase_log', count(*) FROM phase_log
UNION ALL SELECT 'control_log', count(*) FROM control_log
UNION ALL SELECT 'pill_readings', count(*) FROM (SELECT DISTINCT lower(device_id), time_utc FROM pill_telemetry)
UNION ALL SELECT 'temp_controller_readings', count(*)
  FROM (SELECT DISTINCT lower(device_id), time_utc FROM controller_telemetry)
