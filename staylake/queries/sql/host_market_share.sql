WITH hosts AS (
    SELECT lga_code, host_id, count(DISTINCT listing_id) AS listings,
        coalesce(sum(revenue_active), 0)::DECIMAL(20, 2) AS revenue
    FROM recent_strict_facts
    JOIN dim_host USING (host_dim_id)
    JOIN dim_lga ON lga_dim_id = listing_lga_dim_id
    GROUP BY ALL
)
SELECT lga_code, row_number() OVER (area ORDER BY revenue DESC, host_id)::INTEGER AS host_rank,
    host_id, listings, revenue,
    (round(1000000 * revenue / nullif(100 * sum(revenue) OVER area, 0)) / 100)::DECIMAL(18, 2) AS revenue_share
FROM hosts
WINDOW area AS (PARTITION BY lga_code)
QUALIFY host_rank <= 5
