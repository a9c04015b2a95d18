-- uses: checked_polls, polled_feeds
SELECT game_pk AS game_id, count(*) AS polls, count(feed_id) AS good_polls,
    last(CASE game_data.status.abstractGameState WHEN 'Final' THEN 'FINAL' WHEN 'Preview' THEN 'Preview' ELSE 'live' END
        ORDER BY polled_at, poll_id) FILTER (reason IS NULL) AS status,
    first(poll_id ORDER BY polled_at, poll_id) FILTER (game_data.status.abstractGameState = 'Final')
        AS first_final_poll_id,
    first_final_poll_id IS NULL AS active,
    coalesce(max(len(live_data.plays.allPlays)), 0)::INTEGER AS max_plays
FROM checked_polls LEFT JOIN polled_feeds ON feed_id = poll_id
GROUP BY game_pk
