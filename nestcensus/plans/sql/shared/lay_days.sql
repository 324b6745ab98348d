-- uses: dated_broods
SELECT popid, breedingseason, species, CAST(dayofyear(observed) AS INTEGER) AS lay_day
FROM dated_broods
WHERE clutchtype_calculated = 'first' AND year(observed) = breedingseason
