WITH yields AS (
    SELECT listing_neighbourhood, lga_code,
        sum(revenue_active) / nullif(count(DISTINCT listing_id) FILTER (active_flag), 0) AS yield
    FROM described_facts
    WHERE recent AND neighbourhood_dim_id <> '-1' AND listing_lga_dim_id <> '-1'
    GROUP BY 1, 2
)
SELECT nullif(corr(median_age_persons, yield), 'NaN') AS correlation_coefficient, count(*) AS data_points
FROM yields
JOIN area_numbers USING (lga_code)
JOIN median_numbers USING (area)
