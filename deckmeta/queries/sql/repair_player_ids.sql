WITH roster AS (
    SELECT tournament_id, player_id FROM entrants UNION SELECT tournament_id, player_id FROM deck_lines
), loose AS (
    SELECT player_id, regexp_replace(
        translate(regexp_replace(player_id, '^[\s\p{Z}\x0B\x85]+|[\s\p{Z}\x0B\x85]+$', '', 'g'),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '^nul$', '_nul_') AS loose_id
    FROM (SELECT player_id FROM roster UNION SELECT player_id FROM match_results)
), judged AS (
    SELECT match_id, seat, tournament_id, player_id AS original_id, score, min(entered_as) AS entered_as,
        CASE WHEN bool_or(entered_as = player_id) THEN 'exact'
            WHEN count(DISTINCT entered_as) = 1 THEN 'repaired'
            WHEN count(entered_as) > 0 THEN 'ambiguous' ELSE 'unknown' END AS status
    FROM match_results JOIN loose USING (player_id) LEFT JOIN tournament_matches USING (match_id)
        LEFT JOIN (SELECT tournament_id, loose_id, player_id AS entered_as FROM roster JOIN loose USING (player_id))
            USING (tournament_id, loose_id)
    GROUP BY match_id, seat, tournament_id, player_id, score
), mended AS (
    SELECT match_id, if(status = 'repaired', entered_as, original_id) AS player_id,
        tournament_id, original_id, seat, score, status
    FROM judged
    QUALIFY row_number() OVER (PARTITION BY match_id, player_id ORDER BY seat) = 1
)
SELECT *, CASE WHEN max(score) OVER one_match = min(score) OVER one_match THEN 'Draw'
    WHEN score = max(score) OVER one_match THEN 'Winner' ELSE 'Looser' END AS winner_looser
FROM mended
WINDOW one_match AS (PARTITION BY match_id)
