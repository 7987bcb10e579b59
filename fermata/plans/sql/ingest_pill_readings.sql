SELECT p.device_id, p.time_utc, p.temp AS temperature_c, p.sg AS gravity_sg,
       p.velocity AS gravity_velocity_sg_per_day, p.battery AS battery_percent, p.rssi AS rssi_dbm,
       d.paired_device_id AS paired_temp_controller
FROM pill p LEFT JOIN devices d ON d.device_id = p.device_id
