-- uses: first_clutches, usable_responses, union_candidates
WITH key_lists AS (
    SELECT response_id, query_name, string_agg(usagekey, ',' ORDER BY usagekey) AS key_list
    FROM (SELECT DISTINCT response_id, query_name, usagekey FROM union_candidates
          WHERE status = 'ACCEPTED' AND matchtype = 'EXACT')
    GROUP BY ALL
), latest AS (
    SELECT query_name, response_id, coalesce(key_list, '') AS latest_keys
    FROM usable_responses LEFT JOIN key_lists USING (response_id, query_name)
    QUALIFY row_number() OVER (PARTITION BY query_name ORDER BY fetched_at DESC, response_id DESC) = 1
), compared AS (
    SELECT species, binomialname, pairs, latest.response_id,
           coalesce(k.key_list, '') AS stored_keys, latest_keys
    FROM (SELECT species, count(*) AS pairs FROM first_clutches GROUP BY ALL)
    JOIN species_codes USING (species)
    LEFT JOIN key_lists k ON k.query_name = binomialname AND k.response_id IS NULL
    LEFT JOIN latest ON latest.query_name = binomialname
    WHERE binomialname IS NOT NULL
)
SELECT *, CASE WHEN latest_keys IS NULL THEN 'unchecked' WHEN latest_keys = stored_keys THEN 'same'
               WHEN latest_keys = '' THEN 'lost' ELSE 'changed' END AS outcome
FROM compared
