-- Digamma appears only in differences, so harmonic numbers stand in for it.
-- uses: feature_values
WITH train AS (
    SELECT feature, label, round(value * 100)::BIGINT AS spot, count(*) OVER (PARTITION BY feature, label) AS c
    FROM feature_values WHERE split = 'train' QUALIFY c > 1
),
radii AS (
    SELECT *, count(*) OVER (PARTITION BY feature) AS n,
        list_sort(list_transform(beside, lambda other: abs(other - spot)))[least(4, c)] AS r
    FROM (
        SELECT *, list(spot) OVER (PARTITION BY feature, label ORDER BY spot ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
            AS beside
        FROM train
    )
),
points AS (SELECT feature, label, spot, c, n, r, count(*) AS shots FROM radii GROUP BY ALL),
reached AS (
    SELECT p.*, sum(o.shots) - sign(p.r) AS m, sum(o.shots) FILTER (o.label = p.label) - sign(p.r) AS k
    FROM points p JOIN points o ON o.feature = p.feature AND o.spot BETWEEN p.spot - p.r AND p.spot + p.r
    GROUP BY p.feature, p.label, p.spot, p.c, p.n, p.r, p.shots
),
harmonic AS (
    SELECT x, coalesce(sum(1 / x) OVER (ORDER BY x ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS psi
    FROM (SELECT row_number() OVER () AS x FROM train WHERE feature = 'period')
),
means AS (
    SELECT feature, sum(shots * (hn.psi - hc.psi + hk.psi - hm.psi)) / sum(shots) AS mean
    FROM reached
    JOIN harmonic hn ON hn.x = n JOIN harmonic hc ON hc.x = c JOIN harmonic hk ON hk.x = k JOIN harmonic hm ON hm.x = m
    GROUP BY feature
)
SELECT feature, if(mean < 1e-9, 0, mean) AS information,
    row_number() OVER (ORDER BY round(information, 9) DESC, feature) <= 10 AS selected
FROM means
