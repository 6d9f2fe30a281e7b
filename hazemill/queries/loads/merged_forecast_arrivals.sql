-- What forecast_upsert returns, without the ids that it is free to choose. Stored rows have no seq.
-- uses: forecast_revisions
SELECT city, forecast_day, pollutant,
       last(COLUMNS('_value$') ORDER BY seq NULLS FIRST)::DOUBLE,
       first(COLUMNS('latitude|longitude') ORDER BY seq NULLS FIRST)::DOUBLE,
       timezone('UTC', last(fetched_at ORDER BY seq NULLS FIRST)) AS fetched_at
FROM (SELECT * FROM waqi_forecasts UNION ALL BY NAME SELECT * FROM forecast_revisions)
GROUP BY city, forecast_day, pollutant
