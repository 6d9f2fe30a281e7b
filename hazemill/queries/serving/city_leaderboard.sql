-- uses: leaderboard_worst, leaderboard_best
SELECT 'worst' AS board, * FROM leaderboard_worst
UNION ALL
SELECT 'best', * FROM leaderboard_best
