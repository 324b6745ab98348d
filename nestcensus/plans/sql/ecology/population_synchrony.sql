-- uses: population_counts
WITH site_pairs AS (
    SELECT DISTINCT a.popid AS popid_a, b.popid AS popid_b
    FROM dataset_sites a JOIN dataset_sites b USING (packageid) WHERE a.popid < b.popid
), correlated AS (
    SELECT popid_a, popid_b, a.species, count(*) AS seasons,
           CASE WHEN min(a.n) = max(a.n) OR min(b.n) = max(b.n) THEN NULL
                WHEN abs(corr(a.n, b.n)) < 1e-6 THEN 0 ELSE corr(a.n, b.n) END AS correlation
    FROM site_pairs
    JOIN population_counts a ON a.popid = popid_a
    JOIN population_counts b ON b.popid = popid_b AND b.species = a.species
        AND b.breedingseason = a.breedingseason
    GROUP BY popid_a, popid_b, a.species HAVING count(*) >= 8
), centres AS (
    SELECT popid, CASE WHEN isfinite(latitude) THEN latitude END AS lat,
           CASE WHEN isfinite(longitude) THEN longitude END AS lon
    FROM pop_codes
)
SELECT correlated.*,
       2 * 6378137 * asin(sqrt(sin(radians(a.lat - b.lat) / 2) ^ 2 + cos(radians(a.lat))
           * cos(radians(b.lat)) * sin(radians(a.lon - b.lon) / 2) ^ 2)) AS distance_m
FROM correlated LEFT JOIN centres a ON a.popid = popid_a LEFT JOIN centres b ON b.popid = popid_b
