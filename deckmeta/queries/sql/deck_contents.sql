SELECT tournament_id, player_id, name AS card, sum(card_count)::BIGINT AS copies, count(*)::INTEGER AS printings
FROM distinct_lines
JOIN stage_cards ON card_url = full_url
WHERE card_count > 0 AND name <> ''
GROUP BY ALL
