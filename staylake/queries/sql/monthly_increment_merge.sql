WITH earlier AS (
    SELECT listing_id, fact_month, list(f ORDER BY f) AS facts, sum(revenue_active) AS revenue
    FROM fact_before_latest_file AS f GROUP BY ALL
), later AS (
    SELECT listing_id, fact_month, list(f ORDER BY f) AS facts, sum(revenue_active) AS revenue
    FROM fact_listing_monthly AS f GROUP BY ALL
)
SELECT listing_id, fact_month,
    if(earlier.facts IS NULL, 'inserted', 'updated') AS change_type,
    coalesce(len(earlier.facts), 0) AS rows_before, len(later.facts) AS rows_after,
    earlier.revenue::DECIMAL(20, 2) AS revenue_before, later.revenue::DECIMAL(20, 2) AS revenue_after
FROM later
LEFT JOIN earlier USING (listing_id, fact_month)
WHERE earlier.facts IS DISTINCT FROM later.facts
