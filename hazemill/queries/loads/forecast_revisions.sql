-- The loadable forecast arrivals in the stored types.
WITH typed AS (
    SELECT DISTINCT seq, city, try_cast(regexp_extract(forecast_day, '^\d{4}-\d{2}-\d{2}$') AS DATE) AS forecast_day,
           pollutant, try_cast(COLUMNS('_value$')::VARCHAR AS DECIMAL(8, 2)),
           try_cast(COLUMNS('latitude|longitude')::VARCHAR AS DECIMAL(9, 6)), fetched_at
    FROM forecast_arrivals
)
SELECT * FROM typed WHERE city != '' AND pollutant != '' AND forecast_day IS NOT NULL
