-- uses: event_measures
SELECT *,
       coalesce(popid, 'NA') || '-' || coalesce(CAST(breedingseason AS VARCHAR), 'NA')
           || '-' || coalesce(species, 'NA') AS eventID,
       sample_size AS sampleSizeValue,
       'nest boxes' AS sampleSizeUnit,
       CAST(start_date AS VARCHAR) || '/' || CAST(end_date AS VARCHAR) AS eventDate,
       CAST(dayofyear(start_date) AS INTEGER) AS startDayOfYear,
       CAST(dayofyear(end_date) AS INTEGER) AS endDayOfYear,
       breedingseason AS year,
       'Event' AS type,
       'Weekly box checks, "standard" rounds' AS samplingProtocol,
       'en' AS language,
       'https://registry.example/fs' AS institutionID,
       'EXAMPLE-FS' AS institutionCode
FROM event_measures
