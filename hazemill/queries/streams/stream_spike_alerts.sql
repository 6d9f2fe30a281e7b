-- uses: stage_waqi, added_waqi_arrivals
WITH newest AS (
    SELECT * FROM stage_waqi QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY reading_timestamp DESC) <= 29
), baselines AS (
    SELECT station_id, count(*) AS n, sum(aqi) AS total, count(*) * sum(aqi * aqi) - sum(aqi) * sum(aqi) AS spread
    FROM newest
    GROUP BY station_id
), scored AS (
    SELECT station_id, reading_time, city, aqi, total / n AS baseline_mean,
           round(sqrt(10000 * (n * aqi - total) * (n * aqi - total) * (n - 1) / nullif(n * spread, 0))) / 100 AS z_score
    FROM added_waqi_arrivals JOIN baselines USING (station_id)
    WHERE aqi <= 500 AND n * aqi > total
)
SELECT *, ['Medium', 'High', 'Critical'][1 + (z_score >= 3)::INTEGER + (z_score >= 4)::INTEGER] AS severity
FROM scored
WHERE z_score >= 2.5
