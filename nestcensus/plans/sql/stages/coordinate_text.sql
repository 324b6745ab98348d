-- uses: round_coordinates
SELECT popid,
       rtrim(rtrim(printf('%.5f', decimalLatitude + 0e0), '0'), '.') AS decimalLatitude,
       rtrim(rtrim(printf('%.5f', decimalLongitude + 0e0), '0'), '.') AS decimalLongitude
FROM round_coordinates
