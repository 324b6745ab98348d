-- uses: event_terms
SELECT popid, breedingseason, species, startDayOfYear, endDayOfYear FROM event_terms
