SELECT tournament_id, player_id, deck FROM deck_archetypes WHERE deck IS NOT NULL
