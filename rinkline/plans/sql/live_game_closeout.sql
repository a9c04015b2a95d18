-- uses: polls_in_play
WITH spaced AS (
    SELECT *, epoch_us(fetched_at) - lag(epoch_us(fetched_at)) OVER (PARTITION BY game_id ORDER BY fetched_at, feed_id)
        AS pause
    FROM polls_in_play
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 3600000000) OVER (PARTITION BY game_id ORDER BY fetched_at, feed_id) AS watch
    FROM spaced
)
SELECT game_id, first(feed_id) OVER (PARTITION BY game_id, watch ORDER BY fetched_at, feed_id) AS first_poll_id,
    feed_id AS last_poll_id, count(*) OVER (PARTITION BY game_id, watch) AS polls,
    CASE
        WHEN is_final THEN 'final'
        WHEN (SELECT max(epoch_us(polled_at)) FROM feed_polls) - epoch_us(fetched_at) > 3600000000 THEN 'silent'
        ELSE 'open'
    END AS outcome,
    coalesce(len(live_data.plays.allPlays), 0)::INTEGER AS plays,
    live_data.linescore.teams.home.goals AS home_goals, live_data.linescore.teams.away.goals AS away_goals
FROM numbered
QUALIFY row_number() OVER (PARTITION BY game_id, watch ORDER BY fetched_at DESC, feed_id DESC) = 1
