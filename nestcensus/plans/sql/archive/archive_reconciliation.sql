-- uses: event_id, event_core, occurrence_extension
WITH counted AS (
    SELECT eventID, count(*) AS source_pairs FROM event_id GROUP BY ALL
), core AS (
    SELECT eventID, count(*) AS event_rows, count(eventDate) AS dated,
           count(decimalLatitude + decimalLongitude) AS centred,
           count(coordinateUncertaintyInMeters) AS measured
    FROM event_core GROUP BY ALL
), published AS (
    SELECT eventID, count(*) AS occurrence_rows, count(nullif(scientificName, '')) AS named,
           CAST(sum(organismQuantity) AS BIGINT) AS published_pairs
    FROM occurrence_extension GROUP BY ALL
)
SELECT eventID, source_pairs, event_rows, occurrence_rows, published_pairs,
       concat_ws(',',
           CASE WHEN event_rows > 1 THEN 'repeated_id' END,
           CASE WHEN published_pairs > source_pairs THEN 'overcount' END,
           CASE WHEN named < occurrence_rows THEN 'no_taxon' END,
           CASE WHEN dated < event_rows THEN 'no_date' END,
           CASE WHEN centred < event_rows THEN 'no_centre' END,
           CASE WHEN measured < event_rows THEN 'no_radius' END) AS findings
FROM counted JOIN core USING (eventID) JOIN published USING (eventID)
