SELECT extension, extension_order, count(*) AS printings,
    count(*) FILTER (full_url IN (SELECT card_url FROM deck_lines)) AS played_printings
FROM ranked_printings
GROUP BY extension, extension_order
