-- uses: raw_conform, raw_waqi
WITH writes AS (
    SELECT station_id, reading_time, city, aqi, NULL AS seq FROM raw_waqi
    UNION ALL
    SELECT station_id, reading_time, city, aqi, seq FROM raw_conform WHERE skip_reason IS NULL
)
SELECT station_id, reading_time, count(*) AS write_count, bool_or(seq IS NULL) AS is_stored,
       count(DISTINCT city) AS city_count, first(aqi ORDER BY seq NULLS FIRST) AS kept_aqi,
       last(aqi ORDER BY seq NULLS FIRST) AS last_aqi, count(DISTINCT coalesce(aqi::VARCHAR, '')) > 1 AS is_revised
FROM writes
GROUP BY station_id, reading_time
HAVING count(*) > 1
