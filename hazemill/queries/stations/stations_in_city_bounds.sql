-- uses: station_directory
SELECT b.city, s.data_source, s.station_id, s.city AS reported_city, s.latitude, s.longitude
FROM city_bounds b
JOIN station_directory s ON s.latitude BETWEEN b.lat_min AND b.lat_max AND s.longitude BETWEEN b.lon_min AND b.lon_max
WHERE b.city IN (SELECT trim(city, ' ') FROM watched_cities WHERE provider = 'waqi')
