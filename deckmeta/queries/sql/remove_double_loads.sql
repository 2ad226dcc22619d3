WITH logged AS (
    SELECT match_id, tournament_id, load_id, loaded_at,
        (SELECT count(*) FROM match_results r WHERE r.match_id = m.match_id) AS result_rows,
        (SELECT to_json(list((player_id, score) ORDER BY player_id)) FROM label_outcomes o WHERE o.match_id = m.match_id) AS scores
    FROM tournament_matches m LEFT JOIN match_loads USING (match_id)
), loads AS (
    SELECT tournament_id, load_id, min(loaded_at) AS started_at,
        CASE WHEN load_id IS NULL THEN 'unlogged'
            WHEN row_number() OVER (PARTITION BY tournament_id ORDER BY min(loaded_at) NULLS LAST, load_id) = 1 THEN 'kept'
            ELSE 'removed' END AS action,
        count(*) AS match_count, sum(result_rows)::BIGINT AS result_rows
    FROM logged
    GROUP BY tournament_id, load_id
), numbered AS (
    SELECT tournament_id, load_id, action, coalesce(scores, '[]') AS scores,
        row_number() OVER (PARTITION BY tournament_id, load_id, scores) AS copy
    FROM logged JOIN loads USING (tournament_id, load_id)
), unpaired AS (
    SELECT tournament_id, load_id, count(*) AS matches
    FROM numbered ANTI JOIN (SELECT * FROM numbered WHERE action = 'kept') USING (tournament_id, scores, copy)
    GROUP BY tournament_id, load_id
)
SELECT loads.*, CASE WHEN action = 'removed' THEN coalesce(matches, 0) END AS differing_matches
FROM loads LEFT JOIN unpaired USING (tournament_id, load_id)
