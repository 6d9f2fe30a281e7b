SELECT lower(city) AS city_key,
       (row_number() OVER (PARTITION BY lower(city) ORDER BY forecast_day, pollutant, city))::INTEGER AS sort_order,
       city, forecast_day, pollutant, COLUMNS('_value$')::DOUBLE
FROM waqi_forecasts
WHERE forecast_day >= DATE '2025-03-10'
