SELECT kind, unnest(names) AS name, generate_subscripts(names, 1) AS name_no
FROM (VALUES
    ('brood', ['PopID', 'BreedingSeason', 'Species', 'LocationID', 'ClutchType_calculated',
               'LayDate_observed', 'LayDate_min', 'LayDate_max']),
    ('location', ['LocationID', 'PopID', 'Latitude', 'Longitude'])
) t (kind, names)
