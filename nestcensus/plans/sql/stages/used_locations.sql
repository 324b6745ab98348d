SELECT * FROM nest_locations l
WHERE EXISTS (SELECT 1 FROM broods b WHERE b.locationid IS NOT DISTINCT FROM l.locationid)
