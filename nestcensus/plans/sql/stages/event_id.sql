-- uses: first_clutches
SELECT broodid,
       coalesce(popid, 'NA') || '-' || coalesce(CAST(breedingseason AS VARCHAR), 'NA')
           || '-' || coalesce(species, 'NA') AS eventID
FROM first_clutches
