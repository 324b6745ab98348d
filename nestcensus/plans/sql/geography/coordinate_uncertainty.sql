-- uses: uncertainty_radius
SELECT popid, coordinateUncertaintyInMeters FROM uncertainty_radius
