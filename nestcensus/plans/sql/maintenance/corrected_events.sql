-- uses: corrected_broods, readable_dates
SELECT popid, breedingseason, species,
       count(*) AS n,
       count(DISTINCT [locationid]) AS sample_size,
       least(min(lo.day), min(seen.day)) AS start_date,
       greatest(max(hi.day), max(seen.day)) AS end_date
FROM corrected_broods
LEFT JOIN readable_dates lo ON lo.spelling = laydate_min
LEFT JOIN readable_dates seen ON seen.spelling = laydate_observed
LEFT JOIN readable_dates hi ON hi.spelling = laydate_max
WHERE clutchtype_calculated = 'first'
GROUP BY ALL
