-- uses: stations_in_city_bounds, station_directory
WITH points AS (
    SELECT city, (point // 5)::INTEGER AS grid_row, (point % 5)::INTEGER AS grid_col,
           lat_min + (grid_row + 0.5) / 5 * (lat_max - lat_min) AS latitude,
           lon_min + (grid_col + 0.5) / 5 * (lon_max - lon_min) AS longitude
    FROM (SELECT *, unnest(range(25)) AS point FROM city_bounds)
), weighted AS (
    SELECT p.*, s.last_aqi,
           greatest(0.1, 2 * 6371 * asin(sqrt(sin(radians(s.latitude - p.latitude) / 2) ** 2
               + cos(radians(p.latitude)) * cos(radians(s.latitude))
                   * sin(radians(s.longitude - p.longitude) / 2) ** 2)))
               ** -2 AS weight
    FROM points p
    JOIN stations_in_city_bounds b ON b.city = p.city
    JOIN station_directory s ON s.data_source = b.data_source AND s.station_id = b.station_id
    WHERE s.last_time > TIMESTAMP '2025-03-08 12:30:00'
)
SELECT city, grid_row, grid_col, latitude, longitude, sum(weight * last_aqi) / sum(weight) AS estimated_aqi,
       count(*) AS station_count
FROM weighted
GROUP BY ALL
