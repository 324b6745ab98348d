-- uses: readable_dates
SELECT broods.*, lo.day AS earliest, seen.day AS observed, hi.day AS latest
FROM broods
LEFT JOIN readable_dates lo ON lo.spelling = laydate_min
LEFT JOIN readable_dates seen ON seen.spelling = laydate_observed
LEFT JOIN readable_dates hi ON hi.spelling = laydate_max
