WITH identifiers (model_name, column_name, offending_value) AS (
    SELECT 'waqi_readings', 'id', id FROM waqi_readings
    UNION ALL SELECT 'openaq_readings', 'id', id FROM openaq_readings
    UNION ALL SELECT 'waqi_forecasts', 'id', id FROM waqi_forecasts
    UNION ALL SELECT 'provider_responses', 'seq', seq FROM provider_responses
    UNION ALL SELECT 'waqi_arrivals', 'seq', seq FROM waqi_arrivals
    UNION ALL SELECT 'openaq_arrivals', 'seq', seq FROM openaq_arrivals
    UNION ALL SELECT 'forecast_arrivals', 'seq', seq FROM forecast_arrivals
)
SELECT *, count(*) AS row_count FROM identifiers GROUP BY ALL HAVING count(offending_value) > 1
