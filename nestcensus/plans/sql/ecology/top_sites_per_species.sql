-- uses: population_counts
SELECT species, decade,
       CAST(row_number() OVER (PARTITION BY species, decade ORDER BY pairs DESC, popid) AS INTEGER)
           AS place,
       popid, popname, pairs, pairs / sum(pairs) OVER (PARTITION BY species, decade) AS share
FROM (SELECT species, CAST(floor(breedingseason / 10) * 10 AS INTEGER) AS decade, popid,
             CAST(sum(n) AS BIGINT) AS pairs
      FROM population_counts GROUP BY ALL)
LEFT JOIN pop_codes USING (popid)
QUALIFY place <= 10
