-- uses: feed_flatten, active_station_filter
SELECT * EXCLUDE (kind)
FROM feed_flatten ANTI JOIN active_station_filter USING (poll_id)
WHERE kind = 'city_feed'
