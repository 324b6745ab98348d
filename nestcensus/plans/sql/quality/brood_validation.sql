-- uses: dated_broods
SELECT broodid, popid, breedingseason, species, concat_ws(',',
    CASE WHEN popid IS NULL OR breedingseason IS NULL OR species IS NULL THEN 'missing_key' END,
    CASE WHEN coalesce(clutchtype_calculated, '') NOT IN ('first', 'second', 'replacement')
         THEN 'clutch_type' END,
    CASE WHEN list_count([laydate_min, laydate_observed, laydate_max]) > len(days)
         THEN 'bad_date' END,
    CASE WHEN observed IS NULL AND len(days) < 2 THEN 'no_date' END,
    CASE WHEN days <> list_sort(days) THEN 'date_order' END,
    CASE WHEN len(list_filter(days, lambda d: year(d) <> breedingseason)) > 0 THEN 'wrong_year' END
) AS problems
FROM (SELECT *, list_filter([earliest, observed, latest], lambda d: d IS NOT NULL) AS days
      FROM dated_broods)
WHERE problems <> ''
