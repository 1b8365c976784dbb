SELECT host_neighbourhood_lga, fact_month AS month_year,
    count(DISTINCT host_dim_id) AS distinct_hosts,
    sum(revenue_active)::DECIMAL(20, 2) AS estimated_revenue,
    (round(100 * estimated_revenue / distinct_hosts) / 100)::DECIMAL(20, 2) AS estimated_revenue_per_host
FROM described_facts
WHERE host_lga_dim_id <> '-1'
GROUP BY 1, 2
