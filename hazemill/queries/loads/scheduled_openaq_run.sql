-- uses: both_marts, raw_openaq
-- swaps: raw_openaq for openaq_after_polls
SELECT *
FROM both_marts
WHERE (SELECT count(coalesce(pm25, pm10, no2, o3, co, so2)) = count(*)
              AND max(reading_time) <= TIMESTAMP '2025-03-12 14:00:00'
              AND max(inserted_at) > TIMESTAMP '2025-03-12 06:00:00'
       FROM raw_openaq)
