-- The default model's Shapley values. Each leaf is a game among the features on its path, solved over all their sets.
-- uses: feature_values
WITH model AS (
    SELECT * FROM model_registry WHERE intercept IS NOT NULL AND model_name = 'boosted-extra' AND model_version = '1.0.0'
),
nodes AS (SELECT unnest(nodes, recursive := true) FROM model),
leaves AS (SELECT tree::BIGINT * 2147483648 + node AS leaf_id, * FROM nodes WHERE feature IS NULL),
ancestors AS (SELECT leaf_id, leaf, tree, node >> unnest(range(31)) AS node FROM leaves),
conditions AS (
    SELECT leaf_id, a.leaf, p.feature, product(c.cover / p.cover) AS share,
        coalesce(max(p.threshold) FILTER (c.node % 2 = 1), '-inf') AS low,
        coalesce(min(p.threshold) FILTER (c.node % 2 = 0), 'inf') AS high,
        1 << (row_number() OVER (PARTITION BY leaf_id ORDER BY p.feature) - 1) AS flag,
        count(*) OVER (PARTITION BY leaf_id) AS players
    FROM ancestors a
    JOIN nodes c ON c.tree = a.tree AND c.node = a.node
    JOIN nodes p ON p.tree = a.tree AND p.node = a.node // 2
    GROUP BY leaf_id, a.leaf, p.feature
),
subsets AS (SELECT DISTINCT leaf_id, unnest(range(1 << players)) AS members FROM conditions),
worths AS (
    SELECT leaf_id, m.members AS met, k.members AS known,
        leaf * product(CASE WHEN k.members & flag = 0 THEN share ELSE sign(m.members & flag) END) AS worth
    FROM conditions JOIN subsets m USING (leaf_id) JOIN subsets k USING (leaf_id)
    GROUP BY leaf_id, leaf, m.members, k.members
),
credits AS (
    SELECT leaf_id, met, feature,
        sum(worth * (2 * inside - 1) * gamma(rest + 1) * gamma(players - rest) / gamma(players + 1)) AS credit
    FROM (
        SELECT *, sign(known & flag) AS inside, bit_count(known & ~flag) AS rest
        FROM worths JOIN conditions USING (leaf_id)
    )
    GROUP BY ALL
),
patterns AS (
    SELECT game_id, event_idx, leaf_id, bit_or(flag * (value >= low AND value < high)::INTEGER) AS met
    FROM feature_values JOIN conditions USING (feature)
    GROUP BY ALL
),
totals AS (
    SELECT game_id, event_idx, feature, sum(credit) AS total FROM patterns JOIN credits USING (leaf_id, met) GROUP BY ALL
),
average AS (SELECT sum(l.leaf * l.cover / r.cover) AS leaf FROM leaves l JOIN nodes r ON r.tree = l.tree AND r.node = 1)
SELECT model_name, game_id, event_idx, feature, value, coalesce(total, 0) AS contribution,
    intercept + coalesce(leaf, 0) AS base_value
FROM feature_values LEFT JOIN totals USING (game_id, event_idx, feature), model, average
