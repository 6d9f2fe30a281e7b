SELECT id, location_id,
       coalesce(['pm25', 'pm10', 'no2', 'o3', 'so2', 'co'][list_position(
           [pm25 >= 35.5, pm10 >= 55, no2 >= 100, o3 >= 100, so2 >= 75, co >= 9], true)], 'pm25') AS dominant_pollutant
FROM openaq_readings
