-- uses: check_future_timestamps, check_freshness
WITH checks AS (
    SELECT * FROM check_future_timestamps
    UNION ALL SELECT * FROM check_freshness
    UNION ALL SELECT 'openaq', 'no_null_parameters', count(*), count(*) = 0
              FROM openaq_readings WHERE coalesce(pm25, pm10, no2, o3, co, so2) IS NULL
)
SELECT * EXCLUDE (data_source), bool_and(passed) OVER () AS gate_open FROM checks WHERE data_source = 'openaq'
