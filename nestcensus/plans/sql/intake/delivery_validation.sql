-- uses: delivery_status, delivered_fields, delivered_values
WITH sizes AS (
    SELECT file_id, max(record_no) AS records
    FROM delivered_fields JOIN delivery_status USING (file_id)
    WHERE status = 'accepted' GROUP BY ALL
), loaded AS (
    SELECT file_id, count(DISTINCT record_no) AS whole,
           count(*) FILTER (cell NOT IN ('', 'NA') AND readable IS NULL) AS unreadable_values
    FROM sizes LEFT JOIN delivered_values USING (file_id) GROUP BY ALL
)
SELECT file_id, status, CASE WHEN status = 'bad_header' THEN faulty END AS bad_columns,
       records, records - whole AS ragged_records, unreadable_values, copy_of
FROM delivery_status LEFT JOIN sizes USING (file_id) LEFT JOIN loaded USING (file_id)
