-- The loaded raw table beside a full rebuild over it.
-- uses: waqi_after_arrivals, stream_mart_refresh
WITH days AS (
    SELECT trim(city, ' ') AS city, reading_time::DATE AS reading_date, count(*) AS raw_count,
           count(DISTINCT station_id) AS raw_station_count, sum(aqi)::BIGINT AS raw_aqi_sum,
           max(inserted_at) AS last_inserted_at
    FROM waqi_after_arrivals GROUP BY ALL
)
SELECT days.*, reading_count, avg_aqi, rolling_7d_avg_aqi, severity
FROM days LEFT JOIN stream_mart_refresh USING (city, reading_date)
