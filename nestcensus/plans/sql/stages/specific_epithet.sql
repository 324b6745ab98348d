-- uses: union_candidates
SELECT response_id, canonicalname,
       regexp_split_to_array(canonicalname, '[^\p{L}\p{N}]+')[2] AS specificEpithet
FROM union_candidates
