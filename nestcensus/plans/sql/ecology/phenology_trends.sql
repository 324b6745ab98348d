-- uses: lay_days
SELECT popid, species, count(*) AS seasons, CAST(sum(n) AS BIGINT) AS clutches, avg(day) AS mean_day,
       CASE WHEN abs(10 * regr_slope(day, breedingseason)) < 1e-6 THEN 0
            ELSE 10 * regr_slope(day, breedingseason) END AS days_per_decade
FROM (SELECT popid, species, breedingseason, count(*) AS n, avg(lay_day) AS day
      FROM lay_days WHERE popid IS NOT NULL AND species IS NOT NULL GROUP BY ALL)
GROUP BY popid, species HAVING count(*) >= 5
