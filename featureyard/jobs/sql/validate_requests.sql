-- uses: gazetteer_points
WITH checked AS (
    SELECT request_id, street_no,
        regexp_replace(street_name, '[- \x{A0}\x{AD}\x{200B}\x{200C}\x{2011}]', '', 'g') AS street_key,
        CASE WHEN coalesce(street_name, '') = '' THEN 'Street name is empty'
             WHEN regexp_matches(street_name, '\p{Nd}') THEN 'Only letters are allowed in street name'
             ELSE list_any_value(list_transform([
                 {'label': 'Street number', 'x': street_no, 'lo': 0, 'hi': 300},
                 {'label': 'Size of the apartment in square meters', 'x': sqm, 'lo': 10, 'hi': 800},
                 {'label': 'Number of rooms', 'x': rooms, 'lo': 1, 'hi': 20},
                 {'label': 'Monthly fee', 'x': monthly_fee, 'lo': 0, 'hi': 60000},
                 {'label': 'Monthly operating cost', 'x': monthly_cost, 'lo': 0, 'hi': 20000},
                 {'label': 'Floor', 'x': floor_no, 'lo': -3, 'hi': 35},
                 {'label': 'Year built', 'x': year_built, 'lo': 1850, 'hi': 2023}
             ], lambda field: field.label || CASE WHEN field.x IS NULL OR isnan(field.x) THEN ' is missing'
                                                  WHEN field.x < field.lo THEN ' is too low'
                                                  WHEN field.x > field.hi THEN ' is too high' END)) END AS form_error
    FROM valuation_requests
)
SELECT request_id, coalesce(form_error, CASE WHEN lat IS NULL THEN 'Address not found' END) AS error, street_key, lat, lon
FROM checked AS r LEFT JOIN gazetteer_points AS p
    ON p.street_name = CASE WHEN form_error IS NULL THEN street_key END AND p.street_no = trunc(r.street_no)
