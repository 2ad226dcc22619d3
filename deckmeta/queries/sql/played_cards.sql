SELECT DISTINCT card_type, card_name, card_url,
    CASE
        WHEN contains(card_name, '(A') THEN regexp_extract(card_name, '^[^()]*\(([^)-]*)[^)]*\)', 1)
        WHEN contains(card_name, '(P') THEN 'P-A'
        ELSE 'No extension'
    END AS extension
FROM deck_lines
WHERE starts_with(card_type, 'Pok')
