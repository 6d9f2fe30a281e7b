-- uses: opened_responses
SELECT seq, kind, outcome, CAST(CASE WHEN outcome = 'usable' THEN members ELSE 0 END AS INTEGER) AS item_count
FROM opened_responses
