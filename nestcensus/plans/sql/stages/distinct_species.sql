-- uses: first_clutches
SELECT DISTINCT species AS SpeciesID FROM first_clutches
