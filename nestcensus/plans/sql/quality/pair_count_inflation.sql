-- uses: first_clutches
SELECT popid, breedingseason, species, count(*) AS n, count(DISTINCT broodid) AS distinct_broods,
       count(DISTINCT coalesce('female ' || female, 'brood ' || broodid)) AS distinct_pairs
FROM (SELECT *, min(femaleid) OVER (PARTITION BY popid, breedingseason, species, broodid) AS female
      FROM first_clutches)
GROUP BY ALL
HAVING n > distinct_pairs
