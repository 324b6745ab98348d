-- uses: first_clutches
WITH RECURSIVE walks (species, usagekey, visited) AS (
    SELECT s.species, usagekey, [usagekey]
    FROM species_codes s JOIN taxon_candidates ON query_name = binomialname
    WHERE matchtype = 'EXACT'
    UNION
    SELECT w.species, acceptedusagekey, list_append(visited, acceptedusagekey)
    FROM walks w JOIN taxon_candidates USING (usagekey)
    WHERE status = 'SYNONYM' AND NOT list_contains(visited, acceptedusagekey)
), resolved AS (
    SELECT species, usagekey AS accepted_key, CAST(len(visited) - 1 AS INTEGER) AS steps
    FROM walks
    WHERE usagekey IN (SELECT usagekey FROM taxon_candidates WHERE status = 'ACCEPTED')
    QUALIFY row_number() OVER (PARTITION BY species ORDER BY steps, usagekey) = 1
)
SELECT popid, breedingseason, accepted_key,
       count(*) AS pairs, count(DISTINCT species) AS codes, max(steps) AS max_steps
FROM first_clutches LEFT JOIN resolved USING (species)
GROUP BY ALL
