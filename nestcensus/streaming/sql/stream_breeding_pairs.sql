-- uses: first_clutches
SELECT popid, breedingseason, species, count(*) AS n, max(received_at) AS last_received
FROM first_clutches GROUP BY ALL
