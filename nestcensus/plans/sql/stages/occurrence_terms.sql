-- uses: pairs_with_event_id
SELECT * RENAME (n AS organismQuantity), 'breeding pairs' AS organismQuantityType,
       'present' AS occurrenceStatus, 'HumanObservation' AS basisOfRecord
FROM pairs_with_event_id
