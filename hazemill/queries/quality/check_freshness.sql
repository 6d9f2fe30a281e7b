-- uses: raw_waqi, raw_openaq
SELECT 'waqi' AS data_source, 'recent_data_exists' AS check_name, count(*) AS observed, count(*) > 0 AS passed
FROM raw_waqi WHERE inserted_at > TIMESTAMP '2025-03-10 10:30:00'
UNION ALL
SELECT 'openaq', 'recent_data_exists', count(*), count(*) > 0
FROM raw_openaq WHERE inserted_at > TIMESTAMP '2025-03-10 05:30:00'
