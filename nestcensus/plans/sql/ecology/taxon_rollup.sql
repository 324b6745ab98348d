-- uses: first_clutches, taxon_information
WITH placements AS (
    SELECT * FROM (SELECT DISTINCT SpeciesID AS species, "order", family, genus FROM taxon_information)
    QUALIFY count(*) OVER (PARTITION BY species) = 1
), placed AS (
    SELECT *, count(*) OVER (PARTITION BY breedingseason) AS season_pairs
    FROM first_clutches LEFT JOIN placements USING (species)
)
SELECT breedingseason, tier, "order" AS taxon_order,
       CASE WHEN tier <> 'order' THEN family END AS family,
       CASE WHEN tier = 'genus' THEN genus END AS genus,
       count(*) AS pairs, count(DISTINCT species) AS species_count,
       count(*) / max(season_pairs) AS share
FROM (SELECT *, unnest(['order', 'family', 'genus']) AS tier FROM placed)
GROUP BY ALL
