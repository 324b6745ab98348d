-- uses: event_with_location
SELECT eventID, eventDate, coordinateUncertaintyInMeters, concat_ws(',',
    CASE WHEN end_date < start_date THEN 'reversed_dates' END,
    CASE WHEN eventDate IS NOT NULL
              AND NOT (year(start_date) = breedingseason AND year(end_date) = breedingseason)
         THEN 'other_year' END,
    CASE WHEN end_date - start_date > 183 THEN 'long_period' END,
    CASE WHEN abs(decimalLatitude) > 90 OR abs(decimalLongitude) > 180
              OR (decimalLatitude = 0 AND decimalLongitude = 0) THEN 'impossible_centre' END,
    CASE WHEN coordinateUncertaintyInMeters > 500000 THEN 'vast_radius' END,
    CASE WHEN NOT regexp_full_match(countryCode, '[A-Z][A-Z]') THEN 'country_code' END
) AS issues
FROM event_with_location
WHERE issues <> ''
