-- The daily table in decimals. A mean of whole units is exact enough as a double to be rounded once.
-- uses: exact_readings
WITH votes AS (
    SELECT city, reading_date, dominant_pollutant
    FROM exact_readings
    WHERE dominant_pollutant IS NOT NULL
    GROUP BY city, reading_date, dominant_pollutant
    QUALIFY row_number() OVER (PARTITION BY city, reading_date ORDER BY count(*) DESC, dominant_pollutant) = 1
), rolled_up AS (
    SELECT city, reading_date, round(sum(aqi * 10) / count(aqi))::INTEGER * 0.1 AS avg_aqi,
           max(aqi) AS max_aqi, min(aqi) AS min_aqi,
           round(sum((pm25 * 100)::BIGINT) / count(pm25))::BIGINT * 0.01 AS avg_pm25, max(pm25) AS max_pm25,
           round(sum((pm10 * 100)::BIGINT) / count(pm10))::BIGINT * 0.01 AS avg_pm10,
           round(sum((no2 * 100)::BIGINT) / count(no2))::BIGINT * 0.01 AS avg_no2,
           round(sum((o3 * 100)::BIGINT) / count(o3))::BIGINT * 0.01 AS avg_o3,
           round(sum((latitude * 1000000)::BIGINT) / count(latitude))::INTEGER * 0.000001 AS city_lat,
           round(sum((longitude * 1000000)::BIGINT) / count(longitude))::INTEGER * 0.000001 AS city_lon,
           count(*) AS reading_count, len(list(DISTINCT station_id)) AS station_count
    FROM exact_readings
    GROUP BY ALL
)
SELECT *, round(sum((avg_aqi * 10)::BIGINT) OVER recent / count(avg_aqi) OVER recent)::INTEGER * 0.1
       AS rolling_7d_avg_aqi,
       round(sum((avg_pm25 * 100)::BIGINT) OVER recent / count(avg_pm25) OVER recent)::BIGINT * 0.01
           AS rolling_7d_avg_pm25
FROM rolled_up LEFT JOIN votes USING (city, reading_date)
WINDOW recent AS (PARTITION BY city ORDER BY reading_date ROWS 6 PRECEDING)
