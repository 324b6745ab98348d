-- uses: geographic_coverage, temporal_coverage, taxonomic_coverage
WITH checked AS (
    SELECT packageid, concat_ws(',',
        CASE WHEN regexp_full_match(concat(title), '[ \t\r\n]*') THEN 'title' END,
        CASE WHEN list_bool_or(list_transform(creator, lambda p: regexp_full_match(
                      concat(p.individualname.surname, p.organizationname, p.positionname),
                      '[ \t\r\n]*'))) IS NOT FALSE THEN 'creator' END,
        CASE WHEN regexp_full_match(concat(contact.individualname.surname,
                      contact.organizationname, contact.positionname),
                      '[ \t\r\n]*') THEN 'contact' END,
        CASE WHEN regexp_full_match(concat(geographicdescription), '[ \t\r\n]*')
             THEN 'description' END,
        CASE WHEN west || east || north || south IS NULL THEN 'bounds' END,
        CASE WHEN endDate - beginDate IS NULL THEN 'dates' END,
        CASE WHEN packageid NOT IN (SELECT packageid FROM taxonomic_coverage) THEN 'taxa' END
    ) AS problems
    FROM datasets JOIN geographic_coverage USING (packageid) JOIN temporal_coverage USING (packageid)
)
SELECT packageid, problems = '' AS valid, problems FROM checked
