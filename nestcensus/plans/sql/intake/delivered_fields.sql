-- A comma or line end separates where an even number of quotes lies before it.
WITH tokens AS (
    SELECT file_id, unnest(parts) AS token, generate_subscripts(parts, 1) AS place
    FROM (
        SELECT file_id,
               regexp_extract_all(regexp_replace(content, '^\x{FEFF}', '') || chr(13) || chr(10),
                                  '\r\n|[",\r\n]|[^",\r\n]+') AS parts
        FROM csv_deliveries
    )
), marked AS (
    SELECT *, count_if(token = '"') OVER (PARTITION BY file_id ORDER BY place) % 2 = 0
              AND token IN (',', chr(10), chr(13) || chr(10)) AS separates
    FROM tokens
), placed AS (
    SELECT *, count(*) FILTER (separates) OVER earlier AS field,
           count(*) FILTER (separates AND token <> ',') OVER earlier AS line
    FROM marked
    WINDOW earlier AS (PARTITION BY file_id ORDER BY place
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), fields AS (
    SELECT file_id, line, field,
           string_agg(CASE WHEN separates THEN '' ELSE token END, '' ORDER BY place) AS raw,
           count(*) OVER (PARTITION BY file_id, line) AS width
    FROM placed GROUP BY file_id, line, field
)
SELECT file_id, dense_rank() OVER (PARTITION BY file_id ORDER BY line) - 1 AS record_no,
       row_number() OVER (PARTITION BY file_id, line ORDER BY field) AS column_no, width,
       regexp_full_match(raw, '[^"]*|"([^"]|"")*"') AS well_quoted,
       CASE WHEN raw LIKE '"%' THEN replace(raw[2:-2], '""', '"') ELSE raw END AS cell
FROM fields WHERE width > 1 OR raw <> ''
