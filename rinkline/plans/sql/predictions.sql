-- Each logged prediction with a score and a label, once.
SELECT DISTINCT prediction_id, model_name, game_pk, preds_prob AS score, label
FROM prediction_log
WHERE preds_prob IS NOT NULL AND label IS NOT NULL
