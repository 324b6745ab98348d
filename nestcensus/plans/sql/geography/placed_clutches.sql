-- uses: first_clutches, brood_georeference
SELECT g.*, species
FROM first_clutches c
JOIN brood_georeference g ON g.broodid = c.broodid AND g.popid = c.popid
    AND g.breedingseason = c.breedingseason AND g.locationid IS NOT DISTINCT FROM c.locationid
WHERE origin <> 'none'
