-- uses: event_core, occurrence_extension
WITH sections (section, id_element, first_field, row_class, data_rows, terms) AS (
    SELECT 'core', 'id', 0, 'Event', count(*), [
        'eventID', 'samplingProtocol', 'sampleSizeValue', 'sampleSizeUnit', 'eventDate',
        'startDayOfYear', 'endDayOfYear', 'year', 'continent', 'country', 'countryCode',
        'decimalLatitude', 'decimalLongitude', 'geodeticDatum', 'coordinateUncertaintyInMeters',
        'verbatimLocality', 'type', 'language', 'institutionID', 'institutionCode']
    FROM event_core
    UNION ALL
    SELECT 'extension', 'coreid', 1, 'Occurrence', count(*), [
        'eventID', 'occurrenceID', 'organismQuantity', 'organismQuantityType', 'occurrenceStatus',
        'basisOfRecord', 'scientificName', 'kingdom', 'phylum', 'class', 'order', 'family', 'genus',
        'genericName', 'specificEpithet', 'taxonRank', 'vernacularName', 'taxonomicStatus']
    FROM occurrence_extension
), elements AS (
    SELECT *, id_element AS element, 0 AS column_index, NULL AS name FROM sections
    UNION ALL
    SELECT sections.*, 'field', CAST(i AS INTEGER), terms[i + 1]
    FROM sections, unnest(range(first_field, len(terms))) t (i)
)
SELECT section, element, column_index,
       CASE WHEN name IN ('type', 'language') THEN 'http://purl.org/dc/elements/1.1/'
            ELSE 'http://rs.tdwg.org/dwc/terms/' END || name AS term,
       'http://rs.tdwg.org/dwc/terms/' || row_class AS row_type,
       'UTF-8' AS encoding, ',' AS separator, '"' AS enclosure, 1 AS header_lines, data_rows
FROM elements
