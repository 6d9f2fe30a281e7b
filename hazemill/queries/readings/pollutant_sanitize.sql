SELECT id, if(COLUMNS('^(pm25|pm10|no2|o3|co|so2)$') < 0, NULL, COLUMNS('^(pm25|pm10|no2|o3|co|so2)$')::DOUBLE)
FROM waqi_readings
