-- uses: raw_waqi
SELECT lower(city) AS city_key, sum((temperature * 100)::BIGINT) / (100 * count(temperature)) AS temperature,
       sum((humidity * 100)::BIGINT) / (100 * count(humidity)) AS humidity, count(*) AS reading_count
FROM raw_waqi
WHERE reading_time > TIMESTAMP '2025-03-08 12:30:00'
GROUP BY ALL
