WITH newest AS (
    SELECT DISTINCT ON (tournament_id) tournament_id, extension, extension_order
    FROM deck_lines
    JOIN ranked_printings ON card_url = full_url
    ORDER BY extension_order DESC, extension
)
SELECT tournament_id, extension AS extension_by_url, extension_order, extension_max AS extension_by_name,
    extension IS DISTINCT FROM extension_max AS differs
FROM tournament_eras
LEFT JOIN newest USING (tournament_id)
