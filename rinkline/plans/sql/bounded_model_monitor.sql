-- uses: live_model_monitor
-- For a log that arrives in one batch or in time order, so that no row is late.
SELECT *, 0::BIGINT AS late_shots
FROM live_model_monitor
