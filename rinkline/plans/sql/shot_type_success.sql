-- uses: tidy_shot_export
SELECT *, goals / total AS success_rate, printf('%.2f%%', round_even(10000 * goals / total, 0) / 100) AS success_label
FROM (
    SELECT year, shot_type, count(*) FILTER (event_type = 'Shot') AS shots,
        count(*) FILTER (event_type = 'Goal') AS goals, count(*) AS total
    FROM tidy_shot_export
    WHERE year IS NOT NULL AND shot_type IS NOT NULL
    GROUP BY ALL
)
