WITH newest AS (
    SELECT tournament_id, first(extension ORDER BY extension_order DESC, extension) AS extension_max
    FROM deck_lines
    JOIN ranked_printings ON card_name = name
    GROUP BY ALL
)
SELECT * FROM tournaments LEFT JOIN newest USING (tournament_id)
