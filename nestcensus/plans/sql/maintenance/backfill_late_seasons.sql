-- uses: first_clutches
WITH loaded AS (
    SELECT *, CAST(greatest(year(make_timestamp(epoch_us(received_at))), 2022) AS INTEGER) AS intake
    FROM first_clutches
)
SELECT popid, breedingseason, species, count(*) AS n, first_round, max(intake) AS last_round,
       count(*) FILTER (intake > first_round) AS added_later
FROM (SELECT *, min(intake) OVER (PARTITION BY popid, breedingseason, species) AS first_round
      FROM loaded)
GROUP BY ALL
