-- uses: raw_waqi, raw_openaq
SELECT 'waqi' AS data_source, 'no_future_timestamps' AS check_name, count(*) AS observed, count(*) = 0 AS passed
FROM raw_waqi WHERE reading_time > TIMESTAMP '2025-03-10 13:30:00'
UNION ALL
SELECT 'openaq', 'no_future_timestamps', count(*), count(*) = 0
FROM raw_openaq WHERE reading_time > TIMESTAMP '2025-03-10 13:30:00'
