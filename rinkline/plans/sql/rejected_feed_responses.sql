-- uses: checked_polls
SELECT poll_id, game_pk AS game_id, http_status, reason,
    EXISTS (
        SELECT 1 FROM checked_polls later
        WHERE later.reason IS NULL AND later.game_pk = bad.game_pk AND later.polled_at > bad.polled_at
    ) AS recovered
FROM checked_polls bad
WHERE reason IS NOT NULL
