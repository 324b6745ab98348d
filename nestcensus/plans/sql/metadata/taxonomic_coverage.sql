-- uses: dataset_taxa
SELECT packageid, 'Species' AS taxonRankName, species AS taxonRankValue, commonname AS commonName,
       specieskey AS taxonId
FROM dataset_taxa
