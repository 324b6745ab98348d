-- uses: output_order, numbered_occurrences
SELECT 'event' AS section, record_no, eventID AS record_id FROM output_order
UNION ALL
SELECT 'occurrence', row_number() OVER (ORDER BY popid, breedingseason, species, occurrence_no),
       occurrenceID
FROM numbered_occurrences
