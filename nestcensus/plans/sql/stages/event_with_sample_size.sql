-- uses: event_measures
SELECT popid, breedingseason, species, start_date, end_date, sample_size FROM event_measures
