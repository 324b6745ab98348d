-- uses: dated_broods, valid_locations
SELECT popid, breedingseason, count(*) AS records,
       count(*) FILTER (clutchtype_calculated IN ('first', 'second', 'replacement')) AS typed,
       count(*) FILTER (species IN (SELECT species FROM species_codes)) AS identified,
       count(observed) AS dated,
       count(*) FILTER (EXISTS (SELECT 1 FROM valid_locations l
                                WHERE l.popid = b.popid AND l.locationid = b.locationid)) AS located,
       count(*) FILTER (year(make_timestamp(epoch_us(received_at))) > breedingseason) AS late
FROM dated_broods b
GROUP BY popid, breedingseason
