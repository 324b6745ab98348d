-- uses: dated_broods
WITH begun AS (SELECT popid, locationid, broodid, min(observed) AS day FROM dated_broods GROUP BY ALL)
SELECT popid, locationid, a.broodid AS broodid_a, b.broodid AS broodid_b,
       a.day AS date_a, b.day AS date_b, CAST(abs(a.day - b.day) AS INTEGER) AS days_apart
FROM begun a JOIN begun b USING (popid, locationid)
WHERE a.broodid < b.broodid AND days_apart <= 14
