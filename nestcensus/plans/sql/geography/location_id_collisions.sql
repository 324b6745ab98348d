WITH filed AS (
    SELECT locationid, popid, count(*) OVER (PARTITION BY locationid) AS sites,
           count(*) AS location_rows
    FROM nest_locations WHERE locationid IS NOT NULL GROUP BY locationid, popid
), used AS (
    SELECT f.*, count(broodid) FILTER (b.popid IS NOT DISTINCT FROM f.popid) AS own_broods,
           count(broodid) FILTER (b.popid IS DISTINCT FROM f.popid) AS foreign_broods
    FROM filed f LEFT JOIN broods b USING (locationid) WHERE sites > 1 GROUP BY ALL
)
SELECT *, own_broods = 0 AND foreign_broods > 0 AS borrowed FROM used
