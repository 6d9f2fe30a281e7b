-- What waqi_readings_ingest returns, without the ids that it is free to choose.
-- uses: waqi_poll_readings, raw_waqi
SELECT city, station_name, station_id, aqi, dominant_pollutant,
       try_cast(COLUMNS('^(pm25|pm10|no2|o3)$')::VARCHAR AS DECIMAL(10, 2))::DOUBLE,
       try_cast(co::VARCHAR AS DECIMAL(10, 4))::DOUBLE AS co,
       try_cast(so2::VARCHAR AS DECIMAL(10, 2))::DOUBLE AS so2,
       try_cast(COLUMNS('temperature|humidity')::VARCHAR AS DECIMAL(6, 2))::DOUBLE,
       try_cast(COLUMNS('latitude|longitude')::VARCHAR AS DECIMAL(9, 6))::DOUBLE,
       reading_time, fetched_at AS inserted_at
FROM waqi_poll_readings ANTI JOIN raw_waqi USING (station_id, reading_time)
WHERE station_id != 0 AND reading_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_id, reading_time ORDER BY seq) = 1
