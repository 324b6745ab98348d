-- uses: taxon_lookup
SELECT * FROM taxon_lookup WHERE status = 'ACCEPTED' AND matchtype = 'EXACT'
