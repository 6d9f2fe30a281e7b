-- uses: raw_waqi, raw_openaq
WITH cities AS (
    SELECT DISTINCT provider, trim(city, ' ') AS city FROM watched_cities WHERE provider IN ('waqi', 'openaq')
), loaded AS (
    SELECT 'waqi' AS provider, trim(city, ' ') AS city, station_id, reading_time, inserted_at FROM raw_waqi
    UNION ALL
    SELECT 'openaq', trim(city, ' '), location_id, reading_time, inserted_at FROM raw_openaq
)
SELECT provider, city, city IN (SELECT city FROM city_bounds) AS has_box, count(station_id) AS reading_count,
       count(DISTINCT station_id) AS station_count, max(reading_time) AS last_reading_time,
       max(inserted_at) AS last_inserted_at,
       CASE WHEN count(station_id) = 0 THEN 'silent'
            WHEN max(inserted_at) > TIMESTAMP '2025-03-10 12:30:00' - to_hours(if(provider = 'waqi', 2, 7)) THEN 'fresh'
            ELSE 'stale' END AS coverage
FROM cities LEFT JOIN loaded USING (provider, city)
GROUP BY provider, city
