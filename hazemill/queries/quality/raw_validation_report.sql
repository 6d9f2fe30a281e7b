-- uses: check_not_null, check_future_timestamps, check_freshness
SELECT * EXCLUDE (data_source)
FROM (SELECT * FROM check_not_null WHERE check_name = 'no_null_aqi'
      UNION ALL SELECT * FROM check_future_timestamps
      UNION ALL SELECT * FROM check_freshness)
WHERE data_source = 'waqi'
