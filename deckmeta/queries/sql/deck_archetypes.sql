SELECT player_id, tournament_id, string_agg(name, ', ' ORDER BY name) AS deck
FROM (SELECT DISTINCT tournament_id, player_id, name FROM final_stage_lines)
GROUP BY ALL
