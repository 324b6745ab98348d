-- uses: dataset_links, coordinate_text
SELECT packageid,
       arg_min(decimalLongitude, CAST(decimalLongitude AS DOUBLE)) AS west,
       arg_max(decimalLongitude, CAST(decimalLongitude AS DOUBLE)) AS east,
       arg_max(decimalLatitude, CAST(decimalLatitude AS DOUBLE)) AS north,
       arg_min(decimalLatitude, CAST(decimalLatitude AS DOUBLE)) AS south,
       count(popid) AS sites,
       count(popid) - count(decimalLatitude || decimalLongitude) AS sites_missing_centre
FROM datasets
LEFT JOIN (SELECT * FROM dataset_links JOIN coordinate_text USING (popid)) USING (packageid)
GROUP BY packageid
