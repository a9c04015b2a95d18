-- uses: model_matrix
SELECT split, count(DISTINCT game_id) AS games, count(*) AS shots, sum(label)::BIGINT AS goals, avg(label) AS goal_share
FROM model_matrix
GROUP BY split
