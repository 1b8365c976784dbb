WITH flows AS (
    SELECT l.lga_code AS listing_lga_code, coalesce(h.lga_code, '-1') AS host_lga_code,
        count(DISTINCT listing_id) AS active_listings, coalesce(sum(revenue_active), 0)::DECIMAL(20, 2) AS revenue
    FROM recent_strict_facts
    JOIN dim_lga AS l ON l.lga_dim_id = listing_lga_dim_id
    LEFT JOIN dim_lga AS h ON h.lga_dim_id = host_lga_dim_id
    WHERE active_flag
    GROUP BY ALL
)
SELECT *,
    (round(1000000 * revenue / nullif(100 * sum(revenue) OVER area, 0)) / 100)::DECIMAL(18, 2) AS revenue_share
FROM flows
WINDOW area AS (PARTITION BY listing_lga_code)
