-- uses: plays
SELECT game_id, event_idx, event_type, type_name, players[1].player.id AS player_id,
    full_name, position_type, shoots_catches, birth_date
FROM plays
LEFT JOIN play_types ON type_id = event_type
LEFT JOIN (
    SELECT * FROM player_profiles QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY fetched_at DESC) = 1
) profiles ON profiles.player_id = players[1].player.id
