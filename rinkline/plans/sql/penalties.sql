-- uses: plays
SELECT game_id, feed_id, event_idx, club.id AS team_id, period, 60 * mm + ss AS start_seconds, minutes,
    if(mm + minutes > 20, period + 1, period) AS end_period,
    60 * if(mm + minutes > 20, mm + minutes - 20, mm + minutes) + ss AS end_seconds
FROM plays
WHERE event_type = 'PENALTY' AND period + mm + ss + minutes IS NOT NULL AND club.id IN (home.id, away.id)
