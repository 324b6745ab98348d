WITH watched AS (
    SELECT popid, breedingseason, count(*) FILTER (clutchtype_calculated = 'first') AS n,
           CAST(breedingseason AS BIGINT) - 1
               - lag(breedingseason) OVER (PARTITION BY popid ORDER BY breedingseason) AS gap
    FROM broods WHERE popid IS NOT NULL AND breedingseason IS NOT NULL
    GROUP BY popid, breedingseason
)
SELECT w.popid, s.breedingseason AS first_season, max(w.breedingseason) AS last_season,
       CAST(count(*) AS INTEGER) AS seasons, TRY_CAST(s.gap AS INTEGER) AS gap_before,
       CAST(sum(w.n) AS BIGINT) AS pairs
FROM watched w
ASOF JOIN (FROM watched WHERE gap IS DISTINCT FROM 0) s
    ON w.popid = s.popid AND w.breedingseason >= s.breedingseason
GROUP BY ALL
