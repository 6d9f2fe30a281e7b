-- uses: exact_readings
SELECT reading_id, city, station_name, station_id, aqi, dominant_pollutant,
       COLUMNS('^(pm25|pm10|no2|o3|co|so2|temperature|humidity|latitude|longitude)$')::DOUBLE,
       reading_timestamp, reading_date, reading_hour, data_source, inserted_at
FROM exact_readings
