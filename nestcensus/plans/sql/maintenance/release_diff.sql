-- uses: event_measures, corrected_events
SELECT coalesce(o.popid, c.popid) AS popid,
       coalesce(o.breedingseason, c.breedingseason) AS breedingseason,
       coalesce(o.species, c.species) AS species,
       CASE WHEN o.n IS NULL THEN 'added' WHEN c.n IS NULL THEN 'removed' ELSE 'changed' END
           AS difference,
       o.n AS old_n, c.n AS new_n,
       o.sample_size AS old_sample_size, c.sample_size AS new_sample_size,
       o.start_date AS old_start, c.start_date AS new_start,
       o.end_date AS old_end, c.end_date AS new_end
FROM (FROM event_measures EXCEPT FROM corrected_events) o
FULL JOIN (FROM corrected_events EXCEPT FROM event_measures) c
    ON o.popid IS NOT DISTINCT FROM c.popid
   AND o.breedingseason IS NOT DISTINCT FROM c.breedingseason
   AND o.species IS NOT DISTINCT FROM c.species
