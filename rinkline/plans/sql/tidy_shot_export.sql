-- uses: plays
SELECT game_id, event_idx, try_cast(left(season, 4) AS INTEGER) AS year,
    nullif(nullif(game_time, ''), 'None') AS game_time, nullif(nullif(club.name, ''), 'None') AS team,
    event_name AS event_type, coord_x, coord_y,
    nullif(nullif(players[1].player.fullName, ''), 'None') AS shooter,
    nullif(nullif(players[2].player.fullName, ''), 'None') AS goalie,
    nullif(nullif(shot_type, ''), 'None') AS shot_type, empty_net,
    CASE WHEN event_name = 'Goal' THEN nullif(nullif(strength, ''), 'None') END AS strength
FROM plays
WHERE event_name IN ('Shot', 'Goal') AND coord_x IS NOT NULL AND coord_y IS NOT NULL
