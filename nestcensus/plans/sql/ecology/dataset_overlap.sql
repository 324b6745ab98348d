-- uses: dataset_links, breeding_pairs
WITH published AS (
    SELECT *, count(*) OVER (PARTITION BY packageid) AS size
    FROM breeding_pairs JOIN dataset_links USING (popid)
)
SELECT a.packageid AS packageid_a, b.packageid AS packageid_b,
       count(DISTINCT a.popid) AS shared_sites, count(*) AS shared_events,
       CAST(sum(a.n) AS BIGINT) AS shared_pairs,
       count(*) / max(a.size) AS share_a, count(*) / max(b.size) AS share_b
FROM published a
JOIN published b ON a.popid = b.popid AND a.packageid < b.packageid
                AND a.breedingseason IS NOT DISTINCT FROM b.breedingseason
                AND a.species IS NOT DISTINCT FROM b.species
GROUP BY ALL
