WITH census AS (
    SELECT lga_code_2016, area FROM people_numbers UNION SELECT lga_code_2016, area FROM median_numbers
), places AS (
    SELECT place, if(count(*) > 1, 'ambiguous_place', 'unmapped_place') AS issue
    FROM place_lga_lookup
    GROUP BY place
    HAVING count(lga_code) <> 1
), mentions AS (
    SELECT DISTINCT listing_id, scraped_date, unnest([listing_neighbourhood, host_neighbourhood]) AS place
    FROM listings_clean
)
SELECT issue, place AS subject, count(*) AS observations FROM places JOIN mentions USING (place) GROUP BY ALL
UNION SELECT 'area_without_suburb', lga_code, NULL FROM lga_codes ANTI JOIN suburb_bridge USING (lga_code)
UNION SELECT 'area_without_census', lga_code, NULL FROM area_numbers ANTI JOIN people_numbers USING (area)
UNION SELECT 'area_without_census', lga_code, NULL FROM area_numbers ANTI JOIN median_numbers USING (area)
UNION SELECT 'census_without_area', lga_code_2016, NULL FROM census ANTI JOIN area_numbers USING (area)
UNION SELECT 'unknown_area_name', s.lga_name, NULL
FROM lga_suburbs AS s
ANTI JOIN lga_codes AS c
    ON upper(regexp_replace(trim(c.lga_name, ' '), '[[:space:]]+', ' ', 'g'))
     = upper(regexp_replace(trim(s.lga_name, ' '), '[[:space:]]+', ' ', 'g'))
WHERE s.lga_name IS NOT NULL
