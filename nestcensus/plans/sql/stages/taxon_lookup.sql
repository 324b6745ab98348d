-- uses: species_names
SELECT * FROM taxon_candidates WHERE query_name IN (SELECT binomialname FROM species_names)
