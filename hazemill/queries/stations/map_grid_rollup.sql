-- uses: placed_readings
WITH levels AS (
    SELECT *, unnest([0, 1, 2]) AS zoom_level, unnest([0.1, 1.0, 10.0]) AS cells_per_degree FROM placed_readings
)
SELECT zoom_level, floor(latitude * cells_per_degree)::INTEGER AS cell_row,
       floor(longitude * cells_per_degree)::INTEGER AS cell_col, reading_date, count(*) AS reading_count,
       count(DISTINCT data_source || station_id) AS station_count, avg(aqi) AS mean_aqi, max(aqi) AS max_aqi
FROM levels
GROUP BY ALL
