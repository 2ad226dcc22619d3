SELECT tournament_id, player_id, deck, played_at, final_placing,
    coalesce(wins, 0) AS wins, coalesce(losses, 0) AS losses, coalesce(draws, 0) AS draws
FROM named_entries
LEFT JOIN tournament_facts USING (tournament_id)
LEFT JOIN entrant_facts USING (tournament_id, player_id)
LEFT JOIN match_records USING (tournament_id, player_id)
