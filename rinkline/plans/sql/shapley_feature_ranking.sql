-- uses: shapley_values
WITH measured AS (
    SELECT model_name, feature, count(*) AS shots, avg(abs(contribution)) AS importance,
        CASE WHEN round(stddev_pop(value) * stddev_pop(contribution), 9) > 0 THEN corr(value, contribution) END AS direction
    FROM shapley_values
    GROUP BY ALL
)
SELECT *, importance / nullif(sum(importance) OVER (), 0) AS share,
    (row_number() OVER by_size)::INTEGER AS rank, row_number() OVER by_size <= 10 AND round(importance, 9) > 0 AS selected
FROM measured
WINDOW by_size AS (ORDER BY round(importance, 9) DESC, feature)
