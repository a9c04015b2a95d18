-- uses: plays, game_summaries
SELECT game_id, event_idx + 1 AS event_no, g.season, g.game_type, game_no,
    event_type || ' - ' || description || chr(10) || period_time || ' P-' || period || chr(10)
        || if(period % 2 = 1, home_code, away_code) || repeat(' ', 31) || if(period % 2 = 1, away_code, home_code)
        AS title,
    CASE event_type
        WHEN 'SHOT' THEN 'p' WHEN 'GOAL' THEN '*' WHEN 'GIVEAWAY' THEN 'X' WHEN 'FIGHT' THEN 'X'
        WHEN 'HIT' THEN 'D' WHEN 'TAKEAWAY' THEN 's' WHEN 'PENALTY' THEN 'P' ELSE 'o'
    END AS marker,
    coord_x + coord_y IS NOT NULL AS on_rink,
    if(coord_y IS NULL, NULL, coord_x) AS coord_x, if(coord_x IS NULL, NULL, coord_y) AS coord_y
FROM plays JOIN game_summaries g USING (game_id)
