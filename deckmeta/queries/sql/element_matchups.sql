WITH leads AS (
    SELECT DISTINCT ON (tournament_id, player_id) tournament_id, player_id, element_type, weakness
    FROM final_stage_lines
    JOIN stage_cards ON card_url = full_url
    ORDER BY hp DESC NULLS LAST, full_url
), duels AS (
    SELECT own.element_type AS element1, other.element_type AS element2, own_label = 'Winner' AS won,
        other.weakness = own.element_type AND other.weakness <> '' AS exploits
    FROM player_views seen
    JOIN leads own ON own.tournament_id = seen.tournament_id AND own.player_id = seen.player_id
    JOIN leads other ON other.tournament_id = seen.tournament_id AND other.player_id = seen.opponent_id
    WHERE 'Winner' IN (own_label, opponent_label)
)
SELECT element1, element2, count(*) AS total_match, count(*) FILTER (won) AS match_win,
    match_win / total_match AS win_rate, count(*) FILTER (exploits) AS weakness_match,
    count(*) FILTER (exploits AND won) AS weakness_win
FROM duels
GROUP BY element1, element2
