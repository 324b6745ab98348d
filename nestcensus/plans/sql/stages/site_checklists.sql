-- uses: first_clutches, taxon_information, location_information
SELECT b.popid, verbatimLocality, SpeciesID, scientificName
FROM (SELECT DISTINCT popid, species FROM first_clutches) b
JOIN taxon_information t ON b.species IS NOT DISTINCT FROM t.SpeciesID
JOIN location_information s ON b.popid IS NOT DISTINCT FROM s.popid
