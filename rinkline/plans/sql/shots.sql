-- uses: plays_in_context, flagged_attempts
SELECT p.* REPLACE (if(event_type = 'GOAL', strength, NULL) AS strength),
    club.name AS team, club.triCode AS team_code,
    CASE
        WHEN club.triCode = if(period % 2 = 1, home.triCode, away.triCode) AND period IS NOT NULL
            THEN coalesce(opening.home.rinkSide, 'left')
        WHEN club.triCode = if(period % 2 = 1, away.triCode, home.triCode) AND period IS NOT NULL
            THEN coalesce(opening.away.rinkSide, 'right')
    END AS rink_side,
    players[1].player.fullName AS shooter, players[2].player.fullName AS goalie,
    if(club.name = home.name, 1, 0) AS is_home, if(first_position = 'Forward', 1, 0) AS is_forward, is_shorthanded
FROM plays_in_context p JOIN flagged_attempts USING (game_id, feed_id, event_idx)
WHERE coord_x IS NOT NULL AND coord_y IS NOT NULL AND club IS NOT NULL AND len(players) > 0
