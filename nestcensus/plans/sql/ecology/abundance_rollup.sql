-- uses: first_clutches
SELECT ['countrycode,species,breedingseason', 'countrycode,species', 'countrycode,breedingseason',
        'countrycode', 'species,breedingseason', 'species', 'breedingseason', 'total'
       ][grouping(countrycode, species, breedingseason) + 1] AS grouped_by,
       countrycode, species, breedingseason, count(*) AS pairs, count(DISTINCT popid) AS sites,
       count(DISTINCT (popid, breedingseason, species)) AS event_count
FROM first_clutches LEFT JOIN pop_codes USING (popid)
GROUP BY CUBE (countrycode, species, breedingseason)
HAVING count(*) > 0
