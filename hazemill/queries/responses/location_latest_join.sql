-- uses: useful_pollutant_filter, locations_flatten, pm25_bands
SELECT m.*, l.station_name, l.latitude, l.longitude,
       CAST(round_even(slope * (least(m.pm25, high) - low) + base, 0) AS INTEGER) AS aqi_computed
FROM useful_pollutant_filter m
JOIN locations_flatten l ON l.poll_id = m.poll_id AND l.location_id = m.location_id
LEFT JOIN pm25_bands ON m.pm25 >= 0 AND CAST(printf('%.1f', least(m.pm25, 999)) AS DOUBLE) BETWEEN low AND edge
QUALIFY row_number() OVER (PARTITION BY m.seq ORDER BY l.seq, l.entry_index) = 1
