SELECT spelling, TRY_CAST(spelling AS DATE) AS day
FROM (
    SELECT unnest([laydate_min, laydate_observed, laydate_max]) AS spelling FROM broods
    UNION
    SELECT unnest([laydate_min, laydate_observed, laydate_max]) FROM brood_updates
)
WHERE length(spelling) = 10 AND CAST(TRY_CAST(spelling AS DATE) AS VARCHAR) = spelling
