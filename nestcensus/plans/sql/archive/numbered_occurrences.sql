-- uses: occurrence_with_taxon
SELECT *, eventID || '_' || occurrence_no AS occurrenceID
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY eventID
        ORDER BY usagekey, scientificName, vernacularName, n, kingdom, phylum, class, "order",
                 family, genus, specificEpithet, popid, breedingseason, species
    ) AS occurrence_no
    FROM occurrence_with_taxon
)
