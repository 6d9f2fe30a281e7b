WITH nulls AS (
    SELECT 'waqi' AS data_source, count(*) - count(COLUMNS(*)) FROM waqi_readings
    UNION ALL BY NAME
    SELECT 'openaq' AS data_source, count(*) - count(COLUMNS(*)) FROM openaq_readings
)
SELECT data_source, 'no_null_' || column_name AS check_name, observed, observed = 0 AS passed
FROM (UNPIVOT nulls ON COLUMNS(* EXCLUDE (data_source)) INTO NAME column_name VALUE observed)
