SELECT 'orphan_result' AS rule, NULL::VARCHAR AS tournament_id, match_id, NULL::VARCHAR AS player_id,
    NULL::VARCHAR AS card_url, count(*) AS row_count
FROM match_results ANTI JOIN tournament_matches USING (match_id) GROUP BY match_id
UNION ALL
SELECT 'repeated_result', NULL, match_id, player_id, NULL, count(*)
FROM match_results GROUP BY match_id, player_id HAVING count(*) > 1
UNION ALL
SELECT 'repeated_tournament', tournament_id, NULL, NULL, NULL, count(*)
FROM tournaments GROUP BY tournament_id HAVING count(*) > 1
UNION ALL
SELECT 'missing_tournament', tournament_id, NULL, NULL, NULL, count(*)
FROM deck_lines ANTI JOIN tournaments USING (tournament_id) GROUP BY tournament_id
UNION ALL
SELECT 'repeated_card', NULL, NULL, NULL, full_url, count(*)
FROM card_records GROUP BY full_url HAVING count(full_url) > 1
UNION ALL
SELECT 'unknown_card', NULL, NULL, NULL, card_url, count(*)
FROM deck_lines ANTI JOIN card_records ON card_url = full_url GROUP BY card_url
