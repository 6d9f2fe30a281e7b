-- uses: raw_waqi, raw_openaq
WITH measures AS (
    SELECT 'waqi' AS data_source, reading_time::DATE AS reading_date,
           unnest(['pm25', 'pm10', 'no2', 'o3', 'co', 'so2', 'latitude', 'longitude', 'aqi', 'temperature', 'humidity'])
               AS column_name,
           unnest([pm25, pm10, no2, o3, co, so2, latitude, longitude, aqi, temperature, humidity]) AS measure
    FROM raw_waqi
    UNION ALL
    SELECT 'openaq', reading_time::DATE, unnest(['pm25', 'pm10', 'no2', 'o3', 'co', 'so2', 'latitude', 'longitude']),
           unnest([pm25, pm10, no2, o3, co, so2, latitude, longitude])
    FROM raw_openaq
)
SELECT data_source, reading_date, column_name, count(*) AS row_count, count(*) - count(measure) AS null_count,
       count(*) FILTER (measure < 0) AS negative_count, count(*) FILTER (measure = 0) AS zero_count,
       min(measure)::DOUBLE AS min_value, max(measure)::DOUBLE AS max_value, avg(measure) AS mean_value
FROM measures
GROUP BY ALL
