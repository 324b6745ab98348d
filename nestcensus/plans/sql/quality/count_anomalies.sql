-- uses: population_counts
SELECT *, CASE WHEN n >= 2 * baseline THEN 'up' WHEN n <= baseline / 2 THEN 'down' END AS direction
FROM (
    SELECT popid, c.breedingseason, species, c.n,
           CAST(count(*) AS INTEGER) AS history_seasons, median(past.n) AS baseline
    FROM population_counts c JOIN population_counts past USING (popid, species)
    WHERE CAST(c.breedingseason AS BIGINT) - past.breedingseason BETWEEN 1 AND 5
    GROUP BY ALL
)
WHERE history_seasons >= 3 AND abs(n - baseline) >= 5 AND direction IS NOT NULL
