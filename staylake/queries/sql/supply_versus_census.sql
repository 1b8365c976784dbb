WITH supply AS (
    SELECT listing_lga_dim_id AS lga_dim_id, count(DISTINCT listing_id) AS listings
    FROM card_fact_rows
    GROUP BY 1
)
SELECT lga_code, lga_name, coalesce(listings, 0) AS active_listings, tot_p_p AS population,
    1000 * active_listings / nullif(tot_p_p, 0) AS listings_per_1000_residents,
    median_age_persons AS median_age, median_tot_hhd_inc_weekly AS median_weekly_household_income,
    median_rent_weekly AS median_weekly_rent
FROM dim_lga
JOIN area_numbers USING (lga_code)
LEFT JOIN supply USING (lga_dim_id)
LEFT JOIN (SELECT DISTINCT ON (area) * FROM people_numbers ORDER BY lga_code_2016) USING (area)
LEFT JOIN (SELECT DISTINCT ON (area) * FROM median_numbers ORDER BY lga_code_2016) USING (area)
