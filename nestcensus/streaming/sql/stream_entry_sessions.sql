WITH gaps AS (
    SELECT *, epoch_us(received_at)
              - lag(epoch_us(received_at)) OVER (PARTITION BY popid ORDER BY received_at) AS micros
    FROM broods
), numbered AS (
    SELECT *, count(*) FILTER (micros > 12 * 3600e6)
                  OVER (PARTITION BY popid ORDER BY received_at) AS session
    FROM gaps
)
SELECT popid, min(received_at) AS started_at, max(received_at) AS ended_at, count(*) AS records,
       count(*) FILTER (clutchtype_calculated = 'first') AS pairs,
       min(breedingseason) AS first_season, max(breedingseason) AS last_season
FROM numbered GROUP BY popid, session
