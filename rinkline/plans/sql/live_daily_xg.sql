-- For a log that arrives in one batch or in time order, so that no row is late.
SELECT model_name, strftime(make_timestamp(epoch_us(logged_at)), '%Y-%m-%d') AS day, count(*) AS shots,
    sum(label)::BIGINT AS goals, sum(preds_prob) AS xg, 0::BIGINT AS late_shots
FROM (SELECT DISTINCT * FROM prediction_log WHERE preds_prob IS NOT NULL AND label IS NOT NULL)
GROUP BY ALL
