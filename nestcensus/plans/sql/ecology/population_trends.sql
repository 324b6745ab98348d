-- uses: population_counts
SELECT popid, species, count(*) AS seasons,
       min(breedingseason) AS first_season, max(breedingseason) AS last_season, avg(n) AS mean_pairs,
       exp(regr_slope(ln(n), breedingseason)) AS growth_factor,
       exp(regr_intercept(ln(n), breedingseason)
           + regr_slope(ln(n), breedingseason) * max(breedingseason)) AS fitted_last
FROM population_counts GROUP BY popid, species HAVING count(*) >= 5
