-- uses: delivery_status, delivered_fields
WITH classified AS (
    SELECT h.file_id, h.column_no, h.cell AS column_name, f.record_no, f.cell,
           TRY_CAST(f.cell AS DOUBLE) AS number,
           CASE WHEN f.record_no = 0 THEN 'header'
                WHEN f.cell IN ('', 'NA') THEN 'missing'
                WHEN NOT regexp_full_match(f.cell, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                     OR isfinite(number) IS NOT TRUE THEN 'text'
                WHEN NOT regexp_matches(f.cell, '[.eE]') AND abs(number) < 2 ^ 31 THEN 'integer'
                WHEN number = floor(number) THEN 'whole'
                ELSE 'fraction' END AS form
    FROM delivery_status s
    JOIN delivered_fields h ON h.file_id = s.file_id AND h.record_no = 0
    JOIN delivered_fields f
        ON f.file_id = h.file_id AND f.column_no = h.column_no AND f.width = h.width
    WHERE status IN ('accepted', 'bad_header')
)
SELECT file_id, CAST(column_no AS INTEGER) AS column_no, column_name,
       CASE WHEN bool_or(form = 'text') THEN 'text'
            WHEN bool_or(form IN ('whole', 'fraction')) THEN 'double'
            WHEN bool_or(form = 'integer') THEN 'integer'
            ELSE 'empty' END AS inferred_type,
       count(*) FILTER (form = 'missing') AS missing,
       count(*) FILTER (form = 'integer') AS integers,
       count(*) FILTER (form = 'whole') AS whole_decimals,
       count(*) FILTER (form = 'fraction') AS fractions,
       count(*) FILTER (form = 'text') AS texts,
       arg_min(cell, record_no) FILTER (form = 'text') AS first_text
FROM classified GROUP BY file_id, column_no, column_name
