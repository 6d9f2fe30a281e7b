-- What forecast_ingest returns, without the ids that it is free to choose. Stored rows have no seq.
-- uses: forecast_explode
WITH writes AS (
    SELECT * REPLACE (timezone('UTC', fetched_at) AS fetched_at) FROM waqi_forecasts
    UNION ALL BY NAME
    SELECT seq, entry_index, city, forecast_day, pollutant, try_cast(COLUMNS('_value$')::VARCHAR AS DECIMAL(8, 2)),
           try_cast(COLUMNS('latitude|longitude')::VARCHAR AS DECIMAL(9, 6)), fetched_at
    FROM forecast_explode
    WHERE city != '' AND pollutant != '' AND forecast_day IS NOT NULL
)
SELECT city, forecast_day, pollutant,
       last(COLUMNS('_value$') ORDER BY seq NULLS FIRST, entry_index)::DOUBLE,
       first(COLUMNS('latitude|longitude') ORDER BY seq NULLS FIRST, entry_index)::DOUBLE,
       last(fetched_at ORDER BY seq NULLS FIRST, entry_index) AS fetched_at
FROM writes
GROUP BY city, forecast_day, pollutant
