, pills AS (
  SELECT trim(device_name) AS nm, min(device_id) AS device_id FROM devices
  WHERE device_type = 'pill' AND device_name IS NOT NULL GROUP BY 1)
SELECT c.command_id, c.pill, p.device_id AS pill_id, d.paired_device_id AS controller_id
FROM fermenter_commands c
LEFT JOIN pills p ON p.nm = trim(c.pill)
LEFT JOIN devices d ON d.device_id = p.device_id
WHERE c.pill IS NOT NULL
