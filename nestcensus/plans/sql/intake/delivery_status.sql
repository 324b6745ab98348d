-- uses: delivered_fields, required_columns
WITH faults AS (
    SELECT file_id, string_agg(name, ',' ORDER BY name_no) AS faulty
    FROM csv_deliveries d JOIN required_columns USING (kind)
    WHERE 1 <> (SELECT count(*) FROM delivered_fields f
                WHERE f.file_id = d.file_id AND record_no = 0 AND cell = name)
    GROUP BY ALL
), quoting AS (
    SELECT file_id, bool_and(well_quoted) AS well_quoted FROM delivered_fields GROUP BY ALL
)
SELECT file_id, kind, faulty,
       CASE WHEN kind NOT IN ('brood', 'location') THEN 'unknown_kind'
            WHEN NOT well_quoted THEN 'bad_quoting'
            WHEN well_quoted IS NULL THEN 'empty'
            WHEN faulty IS NOT NULL THEN 'bad_header'
            ELSE 'accepted' END AS status,
       nullif(min(file_id) OVER (PARTITION BY kind, content), file_id) AS copy_of
FROM csv_deliveries LEFT JOIN faults USING (file_id) LEFT JOIN quoting USING (file_id)
