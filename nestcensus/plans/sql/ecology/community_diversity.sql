-- uses: population_counts
WITH communities AS (
    SELECT popid, breedingseason, CAST(sum(n) AS BIGINT) AS pairs, count(*) AS richness,
           sum(p * ln(1 / p)) AS shannon, list(species ORDER BY n DESC, species) AS members
    FROM (SELECT *, n / sum(n) OVER (PARTITION BY popid, breedingseason) AS p FROM population_counts)
    GROUP BY ALL
)
SELECT c.* EXCLUDE (members), c.members[1] AS dominant_species,
       len(list_distinct(c.members || past.members)) - past.richness AS gained,
       gained + past.richness - c.richness AS lost
FROM communities c
LEFT JOIN communities past ON past.popid = c.popid AND past.breedingseason = c.breedingseason - 1
