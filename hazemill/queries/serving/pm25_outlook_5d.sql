SELECT lower(city) AS city_key,
       (row_number() OVER (PARTITION BY lower(city) ORDER BY forecast_day, city))::INTEGER AS sort_order,
       forecast_day, strftime(forecast_day, '%a') AS day_label,
       printf('%.1f', coalesce(avg_value, 0)::DOUBLE)::DOUBLE AS avg_value,
       printf('%.1f', coalesce(min_value, 0)::DOUBLE)::DOUBLE AS min_value,
       printf('%.1f', coalesce(max_value, 0)::DOUBLE)::DOUBLE AS max_value
FROM waqi_forecasts
WHERE pollutant = 'pm25' AND forecast_day >= DATE '2025-03-10'
QUALIFY sort_order <= 5
