-- uses: override_extent, site_centres
SELECT * FROM override_extent LEFT JOIN site_centres USING (popid)
