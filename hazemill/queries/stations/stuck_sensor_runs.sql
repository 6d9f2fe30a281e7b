-- uses: exact_readings
WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY data_source, station_id ORDER BY reading_timestamp DESC) AS age,
           age - row_number() OVER (PARTITION BY data_source, station_id, aqi, pm25 ORDER BY reading_timestamp DESC)
               AS island
    FROM exact_readings
)
SELECT data_source, station_id, min(reading_timestamp) AS run_start, max(reading_timestamp) AS run_end,
       count(*) AS reading_count, aqi, pm25::DOUBLE AS pm25, min(age) = 1 AS is_ongoing
FROM islands
GROUP BY data_source, station_id, aqi, pm25, island
HAVING count(*) >= 8
