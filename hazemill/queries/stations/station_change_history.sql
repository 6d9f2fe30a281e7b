-- uses: placed_readings
WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY data_source, station_id ORDER BY reading_timestamp)
            - row_number() OVER (PARTITION BY data_source, station_id, station_name, latitude, longitude
                                 ORDER BY reading_timestamp) AS island
    FROM placed_readings
), versions AS (
    SELECT data_source, station_id, station_name, latitude, longitude, island,
           min(reading_timestamp) AS valid_from, count(*) AS reading_count
    FROM islands
    GROUP BY ALL
)
SELECT data_source, station_id, (row_number() OVER timeline)::INTEGER AS version_no, station_name,
       COLUMNS('latitude|longitude')::DOUBLE, valid_from, lead(valid_from) OVER timeline AS valid_to, reading_count
FROM versions
WINDOW timeline AS (PARTITION BY data_source, station_id ORDER BY valid_from)
