-- uses: feature_values
WITH train AS (SELECT * FROM feature_values WHERE split = 'train'),
cuts AS (
    SELECT feature, kinds, list_transform(range(1, 20), lambda k: ordered[(len(ordered) - 1) * k // 20 + 1]) AS edges
    FROM (SELECT feature, count(DISTINCT value) AS kinds, list(value ORDER BY value) AS ordered FROM train GROUP BY feature)
),
cells AS (
    SELECT feature, if(kinds <= 20, value, len(list_filter(edges, lambda edge: edge < value))) AS bin, label,
        count(*) AS n
    FROM train JOIN cuts USING (feature)
    GROUP BY ALL
),
terms AS (
    SELECT feature, n / sum(n) OVER (PARTITION BY feature) * ln(n * sum(n) OVER (PARTITION BY feature)
        / (sum(n) OVER (PARTITION BY feature, bin) * sum(n) OVER (PARTITION BY feature, label))) AS term
    FROM cells
)
SELECT feature, sum(term) AS information, row_number() OVER (ORDER BY round(sum(term), 14) DESC, feature) <= 10 AS selected
FROM terms
GROUP BY feature
