SELECT DISTINCT deck, card_url
FROM deck_archetypes
JOIN final_stage_lines USING (tournament_id, player_id)
