SELECT DISTINCT tournament_id, extension_max FROM tournament_latest_set
