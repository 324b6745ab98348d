-- uses: distinct_sites
SELECT * FROM distinct_sites LEFT JOIN pop_codes USING (popid)
