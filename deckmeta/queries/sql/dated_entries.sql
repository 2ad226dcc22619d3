SELECT * FROM named_entries JOIN tournament_facts USING (tournament_id)
