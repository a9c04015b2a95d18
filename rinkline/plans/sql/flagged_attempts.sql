-- For each penalty, the first later play that it no longer covers; for each attempt, who was serving one.
-- uses: plays, penalties
WITH spells AS (
    SELECT t.game_id, t.feed_id, t.team_id, t.event_idx AS called,
        min(CASE
            WHEN p.event_type IS DISTINCT FROM 'PENALTY' AND p.period = end_period AND 60 * mm + ss > end_seconds
                THEN p.event_idx
            WHEN p.event_type = 'GOAL' AND NOT shootout AND t.minutes = 2 THEN p.event_idx + 1
        END) AS loose_end,
        min(CASE
            WHEN p.event_type IS DISTINCT FROM 'PENALTY'
                AND 1200 * p.period + 60 * mm + ss > 1200 * t.period + start_seconds + 60 * t.minutes THEN p.event_idx
            WHEN p.event_type = 'GOAL' AND NOT shootout AND t.minutes = 2
                AND club.id IN (home.id, away.id) AND club.id <> t.team_id THEN p.event_idx + 1
        END) AS strict_end,
        lead(t.event_idx) OVER (PARTITION BY t.game_id, t.feed_id, t.team_id ORDER BY t.event_idx) AS replaced
    FROM penalties t JOIN plays p ON p.game_id = t.game_id AND p.feed_id = t.feed_id AND p.event_idx >= t.event_idx
    GROUP BY t.game_id, t.feed_id, t.team_id, t.event_idx
)
SELECT p.game_id, p.feed_id, p.event_idx, club.id AS team_id,
    coalesce(bool_and(s.team_id <> club.id) FILTER (loose_end IS NULL OR event_idx < loose_end), false)::INTEGER
        AS is_shorthanded,
    coalesce(bool_and(s.team_id <> club.id) FILTER (strict_end IS NULL OR event_idx < strict_end), false)::INTEGER
        AS strict_flag
FROM plays p
LEFT JOIN spells s ON s.game_id = p.game_id AND s.feed_id = p.feed_id AND club.id IN (home.id, away.id)
    AND called < event_idx AND (replaced IS NULL OR event_idx < replaced)
WHERE event_type IN ('SHOT', 'GOAL') AND NOT shootout
GROUP BY p.game_id, p.feed_id, p.event_idx, club.id
