WITH numbers AS (
    SELECT 20000 + n AS number, 'R' AS game_type FROM range(1, 1272) regular(n)
    UNION ALL
    SELECT 30000 + n, 'P' FROM range(100, 500) playoff(n)
    WHERE n % 10 BETWEEN 1 AND 7 AND n // 10 % 10 BETWEEN 1 AND 2 ** (4 - n // 100)
),
wanted AS (
    SELECT season, unnest((SELECT list(numbers) FROM numbers), recursive := true)
    FROM (SELECT DISTINCT game_pk // 1000000 AS season FROM game_feeds)
)
SELECT season * 1000000 + number AS game_id, season // 10000 AS circuit, (season % 10000)::INTEGER AS year, game_type
FROM wanted
WHERE season * 1000000 + number NOT IN (SELECT game_pk FROM game_feeds)
