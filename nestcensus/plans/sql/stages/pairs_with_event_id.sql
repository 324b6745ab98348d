-- uses: event_terms
SELECT popid, breedingseason, species, n, eventID FROM event_terms
