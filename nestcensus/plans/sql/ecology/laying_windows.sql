-- uses: lay_days
SELECT species, CAST(floor(breedingseason / 10) * 10 AS INTEGER) AS decade, count(*) AS clutches,
       quantile_disc(lay_day, 0.05) AS p05, quantile_disc(lay_day, 0.5) AS p50,
       quantile_disc(lay_day, 0.95) AS p95
FROM lay_days WHERE species IS NOT NULL GROUP BY ALL
