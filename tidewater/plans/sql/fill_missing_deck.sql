SELECT voyage_id, pclass, COALESCE(deck, 'unknown') AS deck FROM passengers
