WITH extremes AS (
    SELECT * FROM lga_revenue_ranking WHERE rank_from_top <= 3
    UNION ALL
    SELECT * FROM lga_revenue_ranking WHERE rank_from_bottom <= 3
)
SELECT if(rank_from_top <= 3, 'Top 3', 'Bottom 3') AS category, lga_name, e.lga_code,
    rev_per_active_listing, pct_age_0_19, pct_age_20_44, pct_age_45_64, pct_age_65_plus,
    median_age_persons AS median_age, average_household_size AS avg_household_size
FROM extremes AS e
JOIN area_numbers USING (lga_code)
LEFT JOIN median_numbers USING (area)
LEFT JOIN census_age_shares ON lga_number = area
