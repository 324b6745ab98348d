-- uses: site_extent
SELECT popid,
       CASE WHEN isfinite(latitude) THEN latitude END AS latitude,
       CASE WHEN isfinite(longitude) THEN longitude END AS longitude
FROM pop_codes SEMI JOIN site_extent USING (popid)
