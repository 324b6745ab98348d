-- uses: dataset_links, first_clutches
WITH in_use AS (
    SELECT DISTINCT packageid, species, binomialname, commonname
    FROM first_clutches JOIN dataset_links USING (popid) LEFT JOIN species_codes USING (species)
)
SELECT asked.packageid, in_use.species AS code, c.species, commonname, specieskey
FROM (SELECT DISTINCT packageid, binomialname FROM in_use) asked
JOIN taxon_candidates c ON query_name = asked.binomialname
LEFT JOIN in_use ON in_use.packageid = asked.packageid
                AND in_use.binomialname IS NOT DISTINCT FROM canonicalname
WHERE status = 'ACCEPTED' AND matchtype = 'EXACT'
