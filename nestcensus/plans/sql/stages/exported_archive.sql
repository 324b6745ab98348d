-- uses: map_to_archive
SELECT CASE WHEN CAST(COLUMNS(*) AS VARCHAR) <> '' THEN COLUMNS(*) END FROM map_to_archive
