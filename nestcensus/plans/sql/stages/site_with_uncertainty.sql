-- uses: location_information
SELECT popid, coordinateUncertaintyInMeters FROM location_information
