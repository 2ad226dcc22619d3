WITH spellings AS (
    SELECT player_id,
        regexp_replace(player_id, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS stripped,
        translate(stripped, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered,
        regexp_replace(lowered, '^nul$', '_nul_') AS loose_id
    FROM (SELECT player_id FROM entrants UNION SELECT player_id FROM match_results)
), strangers AS (
    SELECT tournament_id, player_id, count(*) AS results
    FROM label_outcomes
    ANTI JOIN entrants USING (tournament_id, player_id)
    WHERE tournament_id IS NOT NULL
    GROUP BY ALL
), candidates AS (
    SELECT tournament_id, loose_id, min(player_id) AS likely_entrant
    FROM entrant_facts
    JOIN spellings USING (player_id)
    GROUP BY ALL
    HAVING count(*) = 1
)
SELECT tournament_id, player_id, results, likely_entrant
FROM strangers
JOIN spellings USING (player_id)
LEFT JOIN candidates USING (tournament_id, loose_id)
