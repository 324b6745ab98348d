-- uses: dated_broods
SELECT countrycode, species, CAST(date_trunc('week', observed) AS DATE) AS week_start,
       count(*) AS clutches,
       count(*) FILTER (CAST(make_timestamp(epoch_us(received_at)) AS DATE) - observed > 365)
           AS late_clutches
FROM dated_broods LEFT JOIN pop_codes USING (popid)
WHERE clutchtype_calculated = 'first' AND observed IS NOT NULL
GROUP BY ALL
