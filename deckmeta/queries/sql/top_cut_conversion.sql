SELECT *, top8 / entries AS conversion, (top8 / entries) / nullif(sum(top8) OVER () / sum(entries) OVER (), 0) AS lift
FROM (
    SELECT deck, count(*) AS entries, count(*) FILTER (final_placing <= 8) AS top8,
        count(*) FILTER (final_placing = 1) AS titles
    FROM dated_entries
    LEFT JOIN entrant_facts USING (tournament_id, player_id)
    WHERE field_size >= 16
    GROUP BY deck
)
