-- uses: page_facts
SELECT name AS fact_name, count(*) AS occurrences, count(DISTINCT listing_path) AS listings,
    min(listing_path) AS example_path
FROM page_facts
WHERE name NOT IN (
    -- The names that are extracted, then those that are ignored.
    'Slutpris', 'Sista bud', 'Utropspris', 'Prisutveckling', 'Avgift', 'Driftskostnad', 'Bostadstyp', 'Våning',
    'Byggår', 'BRF', 'Energiklass',
    'Dagar till salu', 'Slutpris/m²', 'Storlek', 'Tomtstorlek', 'Upplåtelseform', 'Sidvisningar',
    'Dagar som snart till salu', 'Biarea', 'Boendekostnad', 'Kvadratmeterpris', 'Såld eller borttagen')
GROUP BY name
