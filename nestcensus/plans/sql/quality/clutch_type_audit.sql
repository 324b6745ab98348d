-- uses: dated_broods
SELECT DISTINCT broodid, femaleid, breedingseason, observed AS lay_date,
       CASE WHEN clutchtype_calculated = 'first' AND observed > earliest_date
                THEN 'later_marked_first'
            WHEN clutchtype_calculated IS DISTINCT FROM 'first' AND observed = earliest_date
                THEN 'earliest_not_first' END AS finding,
       earliest_date
FROM (SELECT *, min(observed) OVER (PARTITION BY femaleid, breedingseason) AS earliest_date
      FROM dated_broods WHERE femaleid IS NOT NULL AND breedingseason IS NOT NULL)
WHERE finding IS NOT NULL
