-- uses: event_with_location
SELECT popid, breedingseason, species, eventID, sampleSizeValue, eventDate, verbatimLocality,
       countryCode
FROM event_with_location
