SELECT tournament_id, count(*) AS match_count, count(DISTINCT result) AS distinct_matches,
    count(*) FILTER (copies > 1) AS matches_with_twin
FROM (
    SELECT tournament_id, to_json(list((player_id, score) ORDER BY player_id)) AS result,
        count(*) OVER (PARTITION BY tournament_id, result) AS copies
    FROM label_outcomes
    WHERE tournament_id IS NOT NULL
    GROUP BY tournament_id, match_id
    HAVING count(*) = 2
)
GROUP BY tournament_id
HAVING matches_with_twin = match_count OR 2 * matches_with_twin > match_count
    AND tournament_id IN (SELECT tournament_id FROM tournaments GROUP BY tournament_id HAVING count(*) > 1)
