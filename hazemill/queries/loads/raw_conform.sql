-- Casting through text rounds a double as it is written in decimal.
WITH typed AS (
    SELECT DISTINCT seq, city, station_name, station_id,
           try_cast(regexp_extract(aqi, '^-?[0-9]{1,9}$') AS INTEGER) AS aqi, dominant_pollutant,
           try_cast(COLUMNS('^(pm25|pm10|no2|o3)$')::VARCHAR AS DECIMAL(10, 2))::DOUBLE,
           try_cast(co::VARCHAR AS DECIMAL(10, 4))::DOUBLE AS co,
           try_cast(so2::VARCHAR AS DECIMAL(10, 2))::DOUBLE AS so2,
           try_cast(COLUMNS('temperature|humidity')::VARCHAR AS DECIMAL(6, 2))::DOUBLE,
           try_cast(COLUMNS('latitude|longitude')::VARCHAR AS DECIMAL(9, 6))::DOUBLE,
           timezone('UTC', try_cast(reading_time AS TIMESTAMPTZ)) AS reading_time,
           timezone('UTC', fetched_at) AS inserted_at
    FROM waqi_arrivals
)
SELECT *, CASE WHEN station_id IS NULL OR station_id = 0 THEN 'no_station'
               WHEN reading_time IS NULL THEN 'no_time'
               WHEN city IS NULL THEN 'no_city' END AS skip_reason
FROM typed
