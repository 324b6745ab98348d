-- uses: first_clutches
SELECT popid, breedingseason, species, count(*) AS n FROM first_clutches GROUP BY ALL
