-- uses: ingest_brood_files, delivery_status
SELECT popid, breedingseason, species, count(*) AS n, count(DISTINCT file_id) AS files
FROM ingest_brood_files JOIN delivery_status USING (file_id)
WHERE copy_of IS NULL AND clutchtype_calculated = 'first'
GROUP BY ALL
