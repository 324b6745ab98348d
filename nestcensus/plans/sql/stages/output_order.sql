-- uses: event_terms
SELECT eventID, row_number() OVER (ORDER BY popid, species, breedingseason) AS record_no
FROM event_terms
