-- uses: first_clutches
WITH watched AS (
    SELECT popid, breedingseason, count(*) FILTER (clutchtype_calculated = 'first') AS pairs,
           count(DISTINCT locationid) FILTER (clutchtype_calculated = 'first') AS used
    FROM broods WHERE popid IS NOT NULL AND breedingseason IS NOT NULL GROUP BY ALL
), tallied AS (
    SELECT w.*, count(DISTINCT l.locationid) AS available, count(DISTINCT c.locationid) AS occupied
    FROM watched w
    LEFT JOIN nest_locations l ON l.popid = w.popid AND locationtype = 'box'
        AND w.breedingseason BETWEEN coalesce(startseason, -1e10) AND coalesce(endseason, 1e10)
    LEFT JOIN first_clutches c ON c.popid = w.popid AND c.breedingseason = w.breedingseason
        AND c.locationid = l.locationid
    GROUP BY ALL
)
SELECT * EXCLUDE (used), used - occupied AS unlisted_boxes,
       occupied / nullif(available, 0) AS occupancy
FROM tallied
