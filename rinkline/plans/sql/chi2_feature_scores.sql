-- uses: feature_values
WITH by_label AS (
    SELECT feature, min(value) AS lowest, sum(value) AS observed,
        sum(sum(value)) OVER both_labels * count(*) / sum(count(*)) OVER both_labels AS expected
    FROM feature_values
    WHERE split = 'train' AND feature NOT IN ('is_home', 'is_forward', 'is_shorthanded')
    GROUP BY feature, label
    WINDOW both_labels AS (PARTITION BY feature)
),
scores AS (
    SELECT feature, min(lowest) >= 0 AND sum(observed) > 0 AS eligible,
        if(eligible, sum((observed - expected) ** 2 / expected), NULL) AS chi2
    FROM by_label GROUP BY feature HAVING count(*) = 2
)
SELECT *, eligible AND row_number() OVER (ORDER BY chi2 DESC NULLS LAST, feature) <= 6 AS selected FROM scores
