-- uses: pairs_with_event_id, taxon_information
SELECT p.*, t.* EXCLUDE (SpeciesID, canonicalname, species, specieskey)
FROM pairs_with_event_id p
LEFT JOIN taxon_information t ON p.species IS NOT DISTINCT FROM t.SpeciesID
