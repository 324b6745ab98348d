-- uses: event_terms
SELECT popid, breedingseason, species, eventDate FROM event_terms
