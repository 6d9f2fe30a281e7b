-- uses: raw_conform
WITH outcomes AS (
    SELECT 'waqi_arrivals' AS table_name, seq, coalesce(skip_reason, 'kept') AS outcome FROM raw_conform
    UNION
    SELECT 'openaq_arrivals', seq,
           CASE WHEN location_id IS NULL OR location_id = 0 THEN 'no_station'
                WHEN try_cast(reading_time AS TIMESTAMPTZ) IS NULL THEN 'no_time'
                WHEN city IS NULL THEN 'no_city' ELSE 'kept' END
    FROM openaq_arrivals
    UNION
    SELECT 'forecast_arrivals', seq,
           CASE WHEN coalesce(city, '') = '' THEN 'no_city'
                WHEN try_cast(regexp_extract(forecast_day, '^\d{4}-\d{2}-\d{2}$') AS DATE) IS NULL THEN 'no_day'
                WHEN coalesce(pollutant, '') = '' THEN 'no_pollutant' ELSE 'kept' END
    FROM forecast_arrivals
)
SELECT table_name, outcome, count(*) AS row_count FROM outcomes GROUP BY ALL
