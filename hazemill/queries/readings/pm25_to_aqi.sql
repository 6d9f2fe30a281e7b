-- uses: pm25_bands
SELECT DISTINCT seq, pm25, CAST(round_even(slope * (least(pm25, high) - low) + base, 0) AS INTEGER) AS aqi
FROM openaq_arrivals
LEFT JOIN pm25_bands ON pm25 >= 0 AND CAST(printf('%.1f', least(pm25, 999)) AS DOUBLE) BETWEEN low AND edge
