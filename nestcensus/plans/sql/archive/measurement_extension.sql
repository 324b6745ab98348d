-- uses: first_clutches
SELECT coalesce(popid, 'NA') || '-' || coalesce(CAST(breedingseason AS VARCHAR), 'NA')
           || '-' || coalesce(species, 'NA') AS eventID,
       measurementType, avg(amount) AS measurementValue, measurementUnit, count(*) AS records
FROM (
    SELECT *, 'clutch size' AS measurementType, 'eggs' AS measurementUnit,
           clutchsize_observed AS amount
    FROM first_clutches
    UNION ALL
    SELECT *, 'fledglings', 'young', numberfledged_observed FROM first_clutches
    UNION ALL
    SELECT *, 'nest success', 'proportion', sign(numberfledged_observed) FROM first_clutches
)
WHERE amount >= 0
GROUP BY ALL
