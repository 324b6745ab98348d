-- uses: event_measures
SELECT popid, breedingseason, species, start_date, end_date FROM event_measures
