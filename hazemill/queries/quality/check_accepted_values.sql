-- uses: stage_waqi
WITH offenders (model_name, column_name, offending_value) AS (
    SELECT 'stage_waqi', 'dominant_pollutant', dominant_pollutant FROM stage_waqi
    WHERE dominant_pollutant NOT IN ('pm25', 'pm10', 'no2', 'o3', 'co', 'so2')
    UNION ALL
    SELECT 'waqi_forecasts', 'pollutant', pollutant FROM waqi_forecasts WHERE pollutant NOT IN ('pm25', 'pm10', 'o3')
    UNION ALL
    SELECT 'forecast_arrivals', 'pollutant', pollutant FROM forecast_arrivals
    WHERE pollutant NOT IN ('pm25', 'pm10', 'o3')
)
SELECT *, count(*) AS row_count FROM offenders GROUP BY ALL
