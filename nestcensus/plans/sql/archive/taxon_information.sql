-- uses: taxon_species_codes
SELECT SpeciesID, usagekey, canonicalname, species, specieskey, scientificname AS scientificName,
       kingdom, phylum, taxon_class AS class, taxon_order AS "order", family, genus,
       genus AS genericName,
       regexp_split_to_array(canonicalname, '[^\p{L}\p{N}]+')[2] AS specificEpithet,
       'species' AS taxonRank, commonname AS vernacularName, 'accepted' AS taxonomicStatus
FROM taxon_species_codes
