-- The distance between every two placed stations that could be within 25 km, by brute force.
-- uses: station_directory
SELECT a.data_source, a.station_id, b.data_source AS other_source, b.station_id AS other_id, b.city AS other_city,
       2 * 6371 * asin(least(1, sqrt(sin(radians(b.latitude - a.latitude) / 2) ** 2
           + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ** 2)))
           AS distance_km
FROM station_directory a JOIN station_directory b ON b.latitude BETWEEN a.latitude - 0.3 AND a.latitude + 0.3
