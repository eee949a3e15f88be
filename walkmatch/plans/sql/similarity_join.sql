SELECT id, match_id, score, valuable, match_valuable FROM matches
