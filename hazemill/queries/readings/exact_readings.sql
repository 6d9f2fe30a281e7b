-- The cleaned readings of both providers, still in their decimal types.
-- uses: raw_waqi, raw_openaq
WITH both_sources AS (
    SELECT * REPLACE (lower(trim(dominant_pollutant, ' ')) AS dominant_pollutant), 'waqi' AS data_source
    FROM raw_waqi
    UNION ALL BY NAME
    SELECT *, location_id AS station_id, aqi_computed AS aqi, 'openaq' AS data_source,
           coalesce(['pm25', 'pm10', 'no2', 'o3', 'so2', 'co'][list_position(
               [pm25 >= 35.5, pm10 >= 55, no2 >= 100, o3 >= 100, so2 >= 75, co >= 9], true)], 'pm25')
                   AS dominant_pollutant
    FROM raw_openaq
)
SELECT id AS reading_id, trim(city, ' ') AS city, trim(station_name, ' ') AS station_name, station_id, aqi,
       dominant_pollutant,
       if(COLUMNS('^(pm25|pm10|no2|o3|co|so2)$') < 0, NULL, COLUMNS('^(pm25|pm10|no2|o3|co|so2)$')),
       temperature, humidity, latitude, longitude, reading_time AS reading_timestamp,
       reading_time::DATE AS reading_date, hour(reading_time)::INTEGER AS reading_hour, data_source, inserted_at
FROM both_sources
WHERE aqi >= 0 AND aqi <= 500
