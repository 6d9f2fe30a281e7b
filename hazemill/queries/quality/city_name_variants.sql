-- uses: raw_waqi, raw_openaq
WITH spellings AS (
    SELECT city, trim(lower(city), ' ' || chr(9) || chr(160)) AS name_key, count(*) AS reading_count,
           min(reading_time) AS first_time, max(reading_time) AS last_time
    FROM (SELECT city, reading_time FROM raw_waqi UNION ALL SELECT city, reading_time FROM raw_openaq)
    GROUP BY city
)
SELECT city, name_key, first_value(city) OVER (PARTITION BY name_key ORDER BY reading_count DESC, city) AS main_city,
       reading_count, first_time, last_time
FROM spellings
QUALIFY count(*) OVER (PARTITION BY name_key) > 1
