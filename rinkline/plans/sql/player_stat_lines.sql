-- uses: scored_shots
WITH credits AS (
    SELECT DISTINCT season, game_type, game_id, event_idx, label, preds_prob, entry.player.id AS player_id,
        if(entry.playerType = 'Scorer', 'Shooter', entry.playerType) AS part
    FROM (SELECT *, unnest(players) AS entry FROM scored_shots WHERE season IS NOT NULL AND game_type IS NOT NULL)
    WHERE entry.player.id IS NOT NULL AND entry.playerType IN ('Shooter', 'Scorer', 'Assist', 'Goalie')
)
SELECT season, game_type, player_id, full_name, position_type, count(DISTINCT game_id) AS games,
    count(*) FILTER (part = 'Shooter') AS shots, count(*) FILTER (part = 'Shooter' AND label = 1) AS goals,
    count(*) FILTER (part = 'Assist' AND label = 1) AS assists,
    coalesce(sum(preds_prob) FILTER (part = 'Shooter'), 0) AS xg,
    count(*) FILTER (part = 'Goalie') AS shots_against, count(*) FILTER (part = 'Goalie' AND label = 1) AS goals_against,
    coalesce(sum(preds_prob) FILTER (part = 'Goalie'), 0) AS xg_against
FROM credits
LEFT JOIN (
    SELECT * FROM player_profiles QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY fetched_at DESC) = 1
) USING (player_id)
GROUP BY ALL
