-- uses: raw_waqi
SELECT lower(city) AS city_key, station_id, station_name, aqi, COLUMNS('latitude|longitude')::DOUBLE, reading_time
FROM raw_waqi
WHERE reading_time > TIMESTAMP '2025-03-08 12:30:00' AND latitude + longitude IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY lower(city), station_id ORDER BY reading_time DESC) = 1
    AND dense_rank() OVER (PARTITION BY lower(city) ORDER BY station_id) <= 15
