-- uses: dataset_links, event_measures
SELECT packageid, min(start_date) AS beginDate, max(end_date) AS endDate
FROM datasets LEFT JOIN dataset_links USING (packageid) LEFT JOIN event_measures USING (popid)
GROUP BY packageid
