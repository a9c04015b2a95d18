-- uses: current_feeds, newest_polls
WITH days AS (
    SELECT schedule_id, fetched_at, unnest(dates) AS day, generate_subscripts(dates, 1) AS day_no FROM schedule_pages
),
listings AS (
    SELECT *, unnest(day.games) AS game, generate_subscripts(day.games, 1) AS game_no FROM days
),
chosen AS (
    SELECT day.date AS game_date, game.gamePk AS game_id,
        game.teams.home.team.name AS home_team, game.teams.away.team.name AS away_team
    FROM listings
    WHERE day.date IS NOT NULL AND game.gamePk IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY day.date, game.gamePk ORDER BY fetched_at DESC, schedule_id DESC, day_no, game_no) = 1
)
SELECT chosen.*,
    CASE WHEN coalesce(p.game_id, f.game_id) IS NOT NULL THEN
        CASE if(p.game_id IS NULL, f.game_data.status.abstractGameState, p.game_data.status.abstractGameState)
            WHEN 'Final' THEN 'FINAL' WHEN 'Preview' THEN 'Preview' ELSE 'live' END
    END AS status
FROM chosen
LEFT JOIN newest_polls p ON p.game_id = chosen.game_id
LEFT JOIN current_feeds f ON f.game_id = chosen.game_id
