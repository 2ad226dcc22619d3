SELECT tournament_id, player_id, card_url, max(card_count) AS card_count FROM deck_lines GROUP BY ALL
