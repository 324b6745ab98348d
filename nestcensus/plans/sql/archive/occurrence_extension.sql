-- uses: numbered_occurrences
SELECT eventID, occurrenceID, n AS organismQuantity, 'breeding pairs' AS organismQuantityType,
       'present' AS occurrenceStatus, 'HumanObservation' AS basisOfRecord, scientificName, kingdom,
       phylum, class, "order", family, genus, genericName, specificEpithet, taxonRank,
       vernacularName, taxonomicStatus
FROM numbered_occurrences
