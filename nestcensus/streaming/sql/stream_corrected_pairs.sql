-- uses: corrected_events
SELECT popid, breedingseason, species, n FROM corrected_events
