-- uses: measurements_flatten, opened_responses
SELECT seq, poll_id, location_id,
       arg_max(sensor_value, entry_index) FILTER (parameter_name = 'pm25') AS pm25,
       arg_max(sensor_value, entry_index) FILTER (parameter_name = 'pm10') AS pm10,
       arg_max(sensor_value, entry_index) FILTER (parameter_name = 'no2') AS no2,
       arg_max(sensor_value, entry_index) FILTER (parameter_name = 'o3') AS o3,
       arg_max(sensor_value, entry_index) FILTER (parameter_name = 'co') AS co,
       arg_max(sensor_value, entry_index) FILTER (parameter_name = 'so2') AS so2,
       CASE WHEN bool_or(has_time) THEN last(measured_at ORDER BY has_time, entry_index)
            ELSE fetched_at END AS reading_time,
       count(sensor_value) FILTER (parameter_name IN ('pm25', 'pm10', 'no2', 'o3')) > 0 AS is_useful
FROM measurements_flatten JOIN opened_responses USING (seq)
GROUP BY seq, poll_id, location_id, fetched_at
