SELECT * EXCLUDE (parsed), json_extract(parsed, '$[*]') AS matches
FROM (SELECT * EXCLUDE (body), TRY_CAST(body AS JSON) AS parsed FROM taxon_responses)
WHERE json_type(parsed) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(parsed, '$[*]'))
