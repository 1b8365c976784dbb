WITH first_reports AS (
    SELECT m.*
    FROM monthly_measures_after_each_file AS m
    WHERE file_no = (SELECT max(file_no) FROM monthly_files WHERE file_month <= m.fact_month)
)
SELECT fact_month, count(a.file_no) AS first_listings, count(*) AS final_listings,
    count(a.file_no) FILTER (
        (a.active_flag, a.avg_price, a.avg_review_rating, a.total_stays_active, a.revenue_active)
        IS DISTINCT FROM
        (z.active_flag, z.avg_price, z.avg_review_rating, z.total_stays_active, z.revenue_active)
    ) AS restated_listings,
    coalesce(sum(a.revenue_active), 0)::DECIMAL(20, 2) AS first_revenue,
    coalesce(sum(z.revenue_active), 0)::DECIMAL(20, 2) AS final_revenue
FROM listing_month_measures AS z
LEFT JOIN first_reports AS a USING (listing_id, fact_month)
GROUP BY fact_month
