-- The first matched measurement of each location and time, in the stored precision.
-- uses: location_latest_join
SELECT city, station_name, location_id,
       try_cast(COLUMNS('^(pm25|pm10|no2|o3)$')::VARCHAR AS DECIMAL(10, 2))::DOUBLE,
       try_cast(co::VARCHAR AS DECIMAL(10, 4))::DOUBLE AS co,
       try_cast(so2::VARCHAR AS DECIMAL(10, 2))::DOUBLE AS so2, aqi_computed,
       try_cast(COLUMNS('latitude|longitude')::VARCHAR AS DECIMAL(9, 6))::DOUBLE,
       country_code, reading_time, fetched_at AS inserted_at
FROM location_latest_join
WHERE location_id != 0 AND reading_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY location_id, reading_time ORDER BY seq) = 1
