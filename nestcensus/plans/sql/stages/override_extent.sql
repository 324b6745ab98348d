-- uses: site_extent
SELECT *, false AS overridden FROM site_extent ANTI JOIN extent_overrides USING (popid)
UNION ALL
SELECT *, true FROM extent_overrides SEMI JOIN site_extent USING (popid)
