-- uses: delivery_status, delivered_fields, required_columns
SELECT s.file_id, s.kind, f.record_no, name, f.cell,
       CASE WHEN f.cell NOT IN ('', 'NA') AND CASE
           WHEN name = 'BreedingSeason' THEN regexp_full_match(f.cell, '[0-9]{1,9}')
           WHEN name LIKE 'LayDate%'
               THEN length(f.cell) = 10 AND CAST(TRY_CAST(f.cell AS DATE) AS VARCHAR) = f.cell
           WHEN name LIKE '%itude'
               THEN regexp_full_match(f.cell, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                    AND isfinite(TRY_CAST(f.cell AS DOUBLE))
           ELSE true END
       THEN f.cell END AS readable
FROM delivery_status s
JOIN required_columns r ON r.kind = s.kind
JOIN delivered_fields h ON h.file_id = s.file_id AND h.record_no = 0 AND h.cell = r.name
JOIN delivered_fields f ON f.file_id = s.file_id AND f.column_no = h.column_no AND f.width = h.width
WHERE status = 'accepted' AND f.record_no > 0
