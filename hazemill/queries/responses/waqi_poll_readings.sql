-- uses: station_feed_join, city_feed_fallback
SELECT seq, poll_id, 'station' AS route, * EXCLUDE (seq, poll_id) FROM station_feed_join
UNION ALL
SELECT seq, poll_id, 'fallback', * EXCLUDE (seq, poll_id) FROM city_feed_fallback
