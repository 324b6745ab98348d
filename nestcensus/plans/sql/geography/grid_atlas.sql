-- uses: placed_clutches
SELECT CAST(floor(latitude * 4) AS INTEGER) AS cell_row,
       CAST(floor(longitude * 4) AS INTEGER) AS cell_col,
       species, CAST(floor(breedingseason / 10) * 10 AS INTEGER) AS decade,
       count(*) AS pairs, count(*) FILTER (origin = 'site') AS pairs_at_centre,
       count(DISTINCT popid) AS sites, count(DISTINCT breedingseason) AS seasons
FROM placed_clutches WHERE species IS NOT NULL GROUP BY ALL
