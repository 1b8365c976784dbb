SELECT listing_id, fact_month, count(*) AS fact_rows,
    count(DISTINCT listing_lga_dim_id) AS listing_lgas, count(DISTINCT host_lga_dim_id) AS host_lgas,
    (sum(revenue_active) - min(revenue_active))::DECIMAL(20, 2) AS excess_revenue
FROM fact_listing_monthly
GROUP BY ALL
HAVING count(*) > 1
