-- uses: exact_readings, placed_readings
WITH positions AS (
    SELECT data_source, station_id, arg_max(COLUMNS('latitude|longitude'), reading_timestamp)::DOUBLE
    FROM placed_readings
    GROUP BY data_source, station_id
)
SELECT data_source, station_id, last(city ORDER BY reading_timestamp) AS city,
       last(station_name ORDER BY reading_timestamp) AS station_name, last(aqi ORDER BY reading_timestamp) AS last_aqi,
       p.latitude, p.longitude, min(reading_timestamp) AS first_time, max(reading_timestamp) AS last_time,
       count(*) AS reading_count, count(DISTINCT reading_date) AS active_days
FROM exact_readings LEFT JOIN positions p USING (data_source, station_id)
GROUP BY data_source, station_id, p.latitude, p.longitude
