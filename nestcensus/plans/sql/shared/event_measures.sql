-- uses: dated_broods
SELECT popid, breedingseason, species,
       count(*) AS n,
       count(DISTINCT [locationid]) AS sample_size,
       least(min(earliest), min(observed)) AS start_date,
       greatest(max(latest), max(observed)) AS end_date
FROM dated_broods
WHERE clutchtype_calculated = 'first'
GROUP BY ALL
