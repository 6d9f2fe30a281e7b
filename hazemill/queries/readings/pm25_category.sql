-- uses: exact_readings, health_categories
SELECT data_source, reading_id, city, pm25::DOUBLE AS pm25,
       (SELECT arg_min(category, level) FROM health_categories WHERE pm25 <= pm25_limit) AS pm25_category
FROM exact_readings
WHERE pm25 IS NOT NULL
