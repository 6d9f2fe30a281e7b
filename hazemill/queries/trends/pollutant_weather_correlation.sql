-- uses: stage_waqi
WITH levels AS (
    SELECT city, temperature, humidity, unnest(['pm25', 'pm10', 'no2', 'o3', 'co', 'so2']) AS pollutant,
           unnest([pm25, pm10, no2, o3, co, so2]) AS x
    FROM stage_waqi
), pairs AS (
    SELECT *, unnest(['temperature', 'humidity']) AS weather, unnest([temperature, humidity]) AS y FROM levels
)
SELECT city, pollutant, weather, count(*) AS pair_count,
       if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM pairs
WHERE x IS NOT NULL AND y IS NOT NULL
GROUP BY city, pollutant, weather
