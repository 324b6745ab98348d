-- uses: accepted_taxa, species_names
SELECT * EXCLUDE (binomialname)
FROM accepted_taxa LEFT JOIN species_names ON canonicalname IS NOT DISTINCT FROM binomialname
