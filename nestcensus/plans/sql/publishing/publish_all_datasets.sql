-- uses: metadata_validation, dataset_links, dataset_taxa, event_measures, site_points, site_centres
WITH extents AS (
    SELECT packageid, p.popid, min(latitude) AS minlat, max(latitude) AS maxlat,
           min(longitude) AS minlon, max(longitude) AS maxlon
    FROM site_points p JOIN dataset_links own USING (popid)
    WHERE EXISTS (
        SELECT 1 FROM broods b JOIN dataset_links used USING (popid)
        WHERE used.packageid = own.packageid AND b.locationid IS NOT DISTINCT FROM p.locationid
    )
    GROUP BY ALL
), half_chords AS (
    SELECT packageid, [
        abs(cos(radians(latitude)) * sin(radians(coalesce(o.minlon, e.minlon) - longitude) / 2)),
        abs(cos(radians(latitude)) * sin(radians(coalesce(o.maxlon, e.maxlon) - longitude) / 2)),
        abs(sin(radians(coalesce(o.minlat, e.minlat) - latitude) / 2)),
        abs(sin(radians(coalesce(o.maxlat, e.maxlat) - latitude) / 2))
    ] AS sides
    FROM extents e JOIN site_centres USING (popid) LEFT JOIN extent_overrides o USING (popid)
    WHERE popid IN (SELECT popid FROM event_measures)
), radii AS (
    SELECT packageid,
           nullif(CAST(ceil(2 * 6378137 * asin(max(list_max(sides))) / 100) AS BIGINT) * 100, 0)
               AS max_uncertainty
    FROM half_chords WHERE list_count(sides) = 4 GROUP BY ALL
), core AS (
    SELECT packageid, count(*) AS event_rows, CAST(sum(sample_size) AS BIGINT) AS sample_size
    FROM event_measures JOIN dataset_links USING (popid) GROUP BY ALL
), extension AS (
    SELECT l.packageid, count(*) AS occurrence_rows, CAST(sum(n) AS BIGINT) AS quantity
    FROM event_measures m JOIN dataset_links l USING (popid)
    LEFT JOIN dataset_taxa t ON t.packageid = l.packageid AND t.code IS NOT DISTINCT FROM m.species
    GROUP BY ALL
)
SELECT packageid, 'published' AS status, event_rows, occurrence_rows, sample_size, quantity,
       max_uncertainty, nullif(institution, '') AS institutionCode
FROM datasets JOIN metadata_validation USING (packageid) JOIN core USING (packageid)
JOIN extension USING (packageid) LEFT JOIN radii USING (packageid)
WHERE valid
UNION ALL BY NAME
SELECT packageid, 'rejected' AS status FROM metadata_validation WHERE NOT valid
