-- uses: feed_flatten, active_station_filter
SELECT * EXCLUDE (kind)
FROM feed_flatten SEMI JOIN active_station_filter USING (poll_id, station_id)
WHERE kind = 'station_feed'
