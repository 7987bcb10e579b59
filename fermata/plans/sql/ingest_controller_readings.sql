SELECT device_id, time_utc, temp AS temperature_c, target AS target_temperature_c, rssi AS rssi_dbm FROM ctl
