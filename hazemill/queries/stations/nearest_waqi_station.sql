-- uses: station_directory, station_distances
SELECT s.station_id AS location_id, s.city, d.other_id AS station_id, d.other_city AS station_city, d.distance_km
FROM station_directory s
LEFT JOIN station_distances d
    ON d.data_source = s.data_source AND d.station_id = s.station_id AND d.other_source = 'waqi' AND d.distance_km <= 25
WHERE s.data_source = 'openaq' AND s.latitude IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY s.station_id ORDER BY round(d.distance_km, 9), d.other_id) = 1
