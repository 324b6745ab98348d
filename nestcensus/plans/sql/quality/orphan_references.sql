SELECT rule, code, count(*) AS row_count
FROM (
    SELECT 'brood_site', popid FROM broods ANTI JOIN pop_codes USING (popid)
    UNION ALL SELECT 'brood_species', species FROM broods ANTI JOIN species_codes USING (species)
    UNION ALL SELECT 'brood_location', locationid
              FROM broods ANTI JOIN nest_locations USING (locationid)
    UNION ALL SELECT 'brood_dataset', popid FROM broods ANTI JOIN dataset_sites USING (popid)
    UNION ALL SELECT 'location_site', popid FROM nest_locations ANTI JOIN pop_codes USING (popid)
    UNION ALL SELECT 'override_site', popid
              FROM extent_overrides ANTI JOIN nest_locations USING (popid)
    UNION ALL SELECT 'link_site', popid FROM dataset_sites ANTI JOIN broods USING (popid)
    UNION ALL SELECT 'link_dataset', packageid
              FROM dataset_sites ANTI JOIN datasets USING (packageid)
) absent (rule, code)
WHERE code IS NOT NULL
GROUP BY ALL
