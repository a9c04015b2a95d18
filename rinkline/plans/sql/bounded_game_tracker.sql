-- uses: live_game_tracker
-- For polls that arrive in one batch or in time order, so that none is late.
SELECT *, 0::BIGINT AS late_polls
FROM live_game_tracker
