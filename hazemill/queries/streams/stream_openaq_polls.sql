-- uses: first_openaq_polls
SELECT * FROM first_openaq_polls
