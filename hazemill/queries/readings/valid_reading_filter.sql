-- uses: raw_waqi
SELECT id, city, station_name, station_id, aqi, dominant_pollutant,
       COLUMNS('^(pm25|pm10|no2|o3|co|so2|temperature|humidity|latitude|longitude)$')::DOUBLE, reading_time, inserted_at
FROM raw_waqi
WHERE aqi >= 0 AND aqi <= 500
