-- uses: usable_responses
WITH typed AS (
    SELECT response_id, query_name,
           list_transform(['usagekey', 'specieskey', 'acceptedusagekey'], lambda k:
               CASE WHEN json_type(m, k) IN ('BIGINT', 'UBIGINT')
                    THEN TRY_CAST(json_extract_string(m, k) AS BIGINT) END) AS numbers,
           list_transform(['scientificname', 'canonicalname', 'status', 'matchtype', 'kingdom',
                           'phylum', 'class', 'order', 'family', 'genus', 'species'], lambda k:
               CASE WHEN json_type(m, k) = 'VARCHAR' THEN json_extract_string(m, k) END) AS texts
    FROM (SELECT response_id, query_name, unnest(matches) AS m FROM usable_responses)
)
SELECT CAST(NULL AS BIGINT) AS response_id, * FROM taxon_candidates
UNION ALL
SELECT response_id, query_name, numbers[1], texts[1], texts[2], texts[3], texts[4], texts[5],
       texts[6], texts[7], texts[8], texts[9], texts[10], texts[11], numbers[2], numbers[3]
FROM typed
