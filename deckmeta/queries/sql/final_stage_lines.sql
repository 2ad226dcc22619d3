SELECT tournament_id, player_id, card_url, name
FROM deck_lines
JOIN flag_last_evolution ON card_url = full_url AND is_last_evolution
