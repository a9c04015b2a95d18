-- Every usable model's probability for every case.
-- uses: cases
WITH models AS (SELECT * FROM model_registry WHERE intercept IS NOT NULL),
nodes AS (SELECT entry_id, unnest(nodes, recursive := true) FROM models),
weights AS (SELECT entry_id, unnest(weights, recursive := true) FROM models),
walk AS (
    WITH RECURSIVE steps AS (
        SELECT unnest((SELECT list(DISTINCT id) FROM cases)) AS id, entry_id, tree, node FROM nodes WHERE node = 1
        UNION ALL
        SELECT id, entry_id, tree, 2 * node + (value >= threshold)::INTEGER
        FROM steps JOIN nodes USING (entry_id, tree, node) JOIN cases USING (id, feature)
    )
    SELECT * FROM steps
),
terms AS (
    SELECT id, entry_id, tree AS place, leaf AS term FROM walk JOIN nodes USING (entry_id, tree, node) WHERE feature IS NULL
    UNION ALL
    SELECT id, entry_id, 0, weight * value FROM weights JOIN cases USING (feature)
)
SELECT id, model_name, model_version,
    1 / (1 + exp(-list_reduce(list(term ORDER BY place, term), lambda total, next: total + next, intercept))) AS preds_prob
FROM terms JOIN models USING (entry_id)
GROUP BY id, model_name, model_version, intercept
