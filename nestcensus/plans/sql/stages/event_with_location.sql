-- uses: event_terms, location_information
SELECT e.*, s.* EXCLUDE (popid)
FROM event_terms e
LEFT JOIN location_information s ON e.popid IS NOT DISTINCT FROM s.popid
