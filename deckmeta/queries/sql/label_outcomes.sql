WITH kept AS (
    SELECT DISTINCT ON (match_id, player_id) match_id, player_id, score FROM match_results ORDER BY seat
), ranges AS (
    SELECT match_id, max(score) AS highest, count(DISTINCT score) AS different_scores FROM kept GROUP BY ALL
)
SELECT match_id, player_id, score, tournament_id,
    CASE WHEN different_scores = 1 THEN 'Draw' WHEN score = highest THEN 'Winner' ELSE 'Looser' END AS winner_looser
FROM kept
JOIN ranges USING (match_id)
LEFT JOIN tournament_matches USING (match_id)
