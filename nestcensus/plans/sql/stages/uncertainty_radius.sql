-- uses: margin_distances
SELECT popid, west, east, north, south,
       CASE WHEN list_count([west, east, north, south]) = 4
            THEN nullif(CAST(ceil(greatest(west, east, north, south) / 100) AS BIGINT) * 100, 0)
       END AS coordinateUncertaintyInMeters
FROM margin_distances
