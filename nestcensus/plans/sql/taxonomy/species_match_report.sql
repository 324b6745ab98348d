-- uses: first_clutches
WITH tallied AS (
    SELECT p.species, pairs, binomialname, commonname, count(usagekey) AS candidates,
           count(*) FILTER (status = 'ACCEPTED' AND matchtype = 'EXACT'
                            AND canonicalname = binomialname) AS accepted
    FROM (SELECT species, count(*) AS pairs FROM first_clutches GROUP BY ALL) p
    LEFT JOIN species_codes s ON s.species = p.species
    LEFT JOIN taxon_candidates ON query_name = binomialname
    GROUP BY ALL
)
SELECT *, CASE WHEN species IS NULL THEN 'no_code'
               WHEN species NOT IN (SELECT species FROM species_codes) THEN 'unlisted'
               WHEN binomialname IS NULL THEN 'no_name'
               WHEN candidates = 0 THEN 'no_candidates'
               WHEN accepted = 0 THEN 'not_accepted'
               WHEN accepted > 1 THEN 'ambiguous'
               ELSE 'matched' END AS outcome
FROM tallied
