-- The difference between two full rebuilds, before and after the load.
-- uses: both_marts, stream_mart_refresh
WITH changed AS (
    SELECT city, reading_date, reading_count, avg_aqi, rolling_7d_avg_aqi, day_over_day_change, severity
    FROM stream_mart_refresh
    EXCEPT
    SELECT city, reading_date, reading_count, avg_aqi, rolling_7d_avg_aqi, day_over_day_change, severity
    FROM both_marts
)
SELECT city, reading_date, if(b.avg_aqi IS NULL, 'insert', 'update') AS change_type, c.* EXCLUDE (city, reading_date),
       b.avg_aqi AS old_avg_aqi, b.severity AS old_severity
FROM changed c LEFT JOIN both_marts b USING (city, reading_date)
