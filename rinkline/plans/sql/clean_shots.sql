-- uses: shots
SELECT game_id, event_idx,
    coalesce(shot_type, (
        SELECT shot_type FROM shots WHERE shot_type IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
    )) AS shot_type,
    shot_type IS NULL AS shot_type_filled, coalesce(empty_net, false) AS empty_net, coalesce(strength, 'Even') AS strength
FROM shots
