-- uses: anomaly_events_mart, exact_readings
WITH by_station AS (
    SELECT city, reading_date, data_source, station_id, count(*) AS n, sum(aqi) AS total,
           sum(aqi * 10 - round(baseline_mean_aqi * 10)::INTEGER) AS excess_tenths
    FROM anomaly_events_mart JOIN exact_readings USING (city, reading_date)
    GROUP BY ALL
)
SELECT city, reading_date,
       (row_number() OVER (same_day ORDER BY excess_tenths DESC, data_source, station_id))::INTEGER AS station_rank,
       data_source, station_id, n AS reading_count, total / n AS station_aqi,
       excess_tenths / (10 * sum(n) OVER same_day) AS contribution,
       (sum(total) OVER same_day - total) / nullif(sum(n) OVER same_day - n, 0) AS aqi_without
FROM by_station
WINDOW same_day AS (PARTITION BY city, reading_date)
QUALIFY station_rank <= 3
