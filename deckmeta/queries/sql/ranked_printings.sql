SELECT full_url, name, extension,
    (1 + coalesce(list_position(
        [contains(extension, '(' || code || ')') FOR code IN ['A1', 'A1a', 'A2', 'A2a', 'A2b', 'A3', 'A3a']], true
    ), 0))::INTEGER AS extension_order
FROM stage_cards
WHERE extension IS NOT NULL
