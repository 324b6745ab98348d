-- uses: lay_days
SELECT countrycode, species, breedingseason, count(*) AS clutches, avg(lay_day) AS mean_day,
       quantile_cont(lay_day, 0.1) AS p10, quantile_cont(lay_day, 0.5) AS median_day,
       quantile_cont(lay_day, 0.9) AS p90
FROM lay_days LEFT JOIN pop_codes USING (popid) GROUP BY ALL
