-- DuckDB counts edits in bytes, so this holds for codes in ASCII.
WITH usage AS (
    SELECT species, count(*) AS row_count FROM broods WHERE species IS NOT NULL GROUP BY ALL
), listed AS (
    SELECT species AS suggestion, coalesce(row_count, 0) AS uses
    FROM species_codes LEFT JOIN usage USING (species)
)
SELECT species, row_count, suggestion,
       CAST(levenshtein(upper(trim(species, ' ')), upper(trim(suggestion, ' '))) AS INTEGER) AS edits
FROM (SELECT * FROM usage ANTI JOIN species_codes USING (species))
LEFT JOIN listed ON levenshtein(upper(trim(species, ' ')), upper(trim(suggestion, ' '))) <= 2
QUALIFY row_number() OVER (PARTITION BY species ORDER BY edits, uses DESC, suggestion) = 1
