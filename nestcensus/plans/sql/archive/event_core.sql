-- uses: event_with_location
SELECT eventID, samplingProtocol, sampleSizeValue, sampleSizeUnit, eventDate, startDayOfYear,
       endDayOfYear, year, continent, country, countryCode, decimalLatitude, decimalLongitude,
       geodeticDatum, coordinateUncertaintyInMeters, verbatimLocality, type, language,
       institutionID, institutionCode
FROM event_with_location
