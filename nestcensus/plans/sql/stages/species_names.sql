-- uses: distinct_species
SELECT SpeciesID, binomialname, commonname
FROM distinct_species LEFT JOIN species_codes ON SpeciesID = species
