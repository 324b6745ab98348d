-- uses: population_counts
SELECT popid, breedingseason, species, coalesce(c.n, 0) AS n,
       CASE WHEN c.n IS NULL THEN 'absent' ELSE 'present' END AS occurrenceStatus
FROM (SELECT DISTINCT popid, breedingseason FROM broods WHERE breedingseason IS NOT NULL)
JOIN (SELECT DISTINCT popid, species FROM population_counts) USING (popid)
LEFT JOIN population_counts c USING (popid, breedingseason, species)
