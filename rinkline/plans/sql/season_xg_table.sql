-- uses: scored_shots
SELECT season, game_type, team_code, count(DISTINCT game_id) AS games, count(*) AS shots, sum(label)::BIGINT AS goals,
    sum(preds_prob) AS xg, goals - xg AS diff,
    (row_number() OVER (PARTITION BY season, game_type ORDER BY xg DESC, team_code))::INTEGER AS xg_rank
FROM scored_shots
WHERE season || game_type || team_code IS NOT NULL
GROUP BY season, game_type, team_code
