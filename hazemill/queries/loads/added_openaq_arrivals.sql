-- What openaq_insert_if_absent returns, without the ids that it is free to choose.
-- uses: pm25_to_aqi, raw_openaq
WITH typed AS (
    SELECT seq, city, station_name, location_id,
           try_cast(COLUMNS('^(pm25|pm10|no2|o3)$')::VARCHAR AS DECIMAL(10, 2))::DOUBLE,
           try_cast(co::VARCHAR AS DECIMAL(10, 4))::DOUBLE AS co,
           try_cast(so2::VARCHAR AS DECIMAL(10, 2))::DOUBLE AS so2, aqi AS aqi_computed,
           try_cast(COLUMNS('latitude|longitude')::VARCHAR AS DECIMAL(9, 6))::DOUBLE, country_code,
           timezone('UTC', try_cast(reading_time AS TIMESTAMPTZ)) AS reading_time,
           timezone('UTC', fetched_at) AS inserted_at
    FROM openaq_arrivals JOIN (SELECT seq, aqi FROM pm25_to_aqi) USING (seq)
)
SELECT * EXCLUDE (seq)
FROM typed ANTI JOIN raw_openaq USING (location_id, reading_time)
WHERE location_id != 0 AND reading_time IS NOT NULL AND city IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY location_id, reading_time ORDER BY seq) = 1
