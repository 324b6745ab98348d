-- uses: delivered_values
SELECT file_id, record_no,
       max(readable) FILTER (name = 'PopID') AS popid,
       CAST(max(readable) FILTER (name = 'BreedingSeason') AS INTEGER) AS breedingseason,
       max(readable) FILTER (name = 'Species') AS species,
       max(readable) FILTER (name = 'LocationID') AS locationid,
       max(readable) FILTER (name = 'ClutchType_calculated') AS clutchtype_calculated,
       CAST(max(readable) FILTER (name = 'LayDate_observed') AS DATE) AS laydate_observed,
       CAST(max(readable) FILTER (name = 'LayDate_min') AS DATE) AS laydate_min,
       CAST(max(readable) FILTER (name = 'LayDate_max') AS DATE) AS laydate_max
FROM delivered_values WHERE kind = 'brood' GROUP BY ALL
