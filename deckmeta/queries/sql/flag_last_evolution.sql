SELECT full_url, name, card_type,
    CASE WHEN starts_with(card_type, 'Pok') THEN parents.parent IS NULL END AS is_last_evolution
FROM stage_cards
LEFT JOIN (SELECT DISTINCT evolves_from AS parent FROM stage_cards) parents ON parent = name
