-- uses: delivered_values
SELECT file_id, record_no,
       max(readable) FILTER (name = 'LocationID') AS locationid,
       max(readable) FILTER (name = 'PopID') AS popid,
       CAST(max(readable) FILTER (name = 'Latitude') AS DOUBLE) AS latitude,
       CAST(max(readable) FILTER (name = 'Longitude') AS DOUBLE) AS longitude
FROM delivered_values WHERE kind = 'location' GROUP BY ALL
