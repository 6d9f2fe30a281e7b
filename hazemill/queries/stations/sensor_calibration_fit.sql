-- uses: exact_readings, nearest_waqi_station
WITH means AS (
    SELECT data_source, station_id, reading_date, sum((pm25 * 100)::BIGINT) / (100 * count(*)) AS level
    FROM exact_readings
    WHERE pm25 IS NOT NULL
    GROUP BY ALL
), shared_days AS (
    SELECT p.location_id, p.station_id, x.level AS x, y.level AS y
    FROM nearest_waqi_station p
    JOIN means x ON x.data_source = 'openaq' AND x.station_id = p.location_id
    JOIN means y ON y.data_source = 'waqi' AND y.station_id = p.station_id AND y.reading_date = x.reading_date
    WHERE p.distance_km <= 1
), fits AS (
    SELECT location_id, if(min(x) < max(x), regr_slope(y, x), NULL) AS gain,
           if(min(x) < max(x), regr_intercept(y, x), NULL) AS intercept
    FROM shared_days
    GROUP BY location_id
)
SELECT location_id, station_id, count(*) AS day_count, gain, intercept, sqrt(avg((x - y) ** 2)) AS rmse_before,
       sqrt(avg((gain * x + intercept - y) ** 2)) AS rmse_after
FROM shared_days JOIN fits USING (location_id)
GROUP BY location_id, station_id, gain, intercept
HAVING count(*) >= 10
