-- uses: stage_waqi, health_risk_mart, anomaly_events_mart, hazardous_without_anomaly, health_categories
WITH nulls AS (
    SELECT 'waqi_readings' AS model_name, count(*) - count(COLUMNS('^(id|city|station_id|reading_time)$'))
    FROM waqi_readings
    UNION ALL BY NAME
    SELECT 'openaq_readings' AS model_name, count(*) - count(COLUMNS('^(id|city|location_id|reading_time)$'))
    FROM openaq_readings
    UNION ALL BY NAME
    SELECT 'stage_waqi' AS model_name, count(*) - count(COLUMNS('^(reading_id|city|station_id|aqi|reading_timestamp)$'))
    FROM stage_waqi
    UNION ALL BY NAME
    SELECT 'health_risk_mart' AS model_name, count(*) - count(COLUMNS('^(city|reading_date|avg_aqi)$'))
    FROM health_risk_mart
    UNION ALL BY NAME
    SELECT 'anomaly_events_mart' AS model_name, count(*) - count(COLUMNS('^(city|reading_date|z_score)$'))
    FROM anomaly_events_mart
), results AS (
    SELECT model_name, column_name, 'not_null' AS test_name, failures
    FROM (UNPIVOT nulls ON COLUMNS(* EXCLUDE (model_name)) INTO NAME column_name VALUE failures)
    UNION ALL
    SELECT 'waqi_readings', 'id', 'unique', count(*)
    FROM (SELECT id FROM waqi_readings GROUP BY id HAVING count(id) > 1)
    UNION ALL
    SELECT 'openaq_readings', 'id', 'unique', count(*)
    FROM (SELECT id FROM openaq_readings GROUP BY id HAVING count(id) > 1)
    UNION ALL
    SELECT 'stage_waqi', 'reading_id', 'unique', count(*)
    FROM (SELECT reading_id FROM stage_waqi GROUP BY reading_id HAVING count(reading_id) > 1)
    UNION ALL
    SELECT 'health_risk_mart', 'aqi_category', 'accepted_values', count(DISTINCT aqi_category)
    FROM health_risk_mart WHERE aqi_category NOT IN (SELECT category FROM health_categories)
    UNION ALL
    SELECT 'anomaly_events_mart', 'severity', 'accepted_values', count(DISTINCT severity)
    FROM anomaly_events_mart WHERE severity NOT IN ('Critical', 'High', 'Medium', 'Low')
    UNION ALL
    SELECT 'health_risk_mart', 'aqi_category', 'hazardous_has_anomaly', count(*) FROM hazardous_without_anomaly
)
SELECT *, failures = 0 AS passed FROM results
