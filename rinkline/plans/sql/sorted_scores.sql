-- uses: predictions
SELECT model_name, score, row_number() OVER (PARTITION BY model_name ORDER BY score) - 1 AS place FROM predictions
