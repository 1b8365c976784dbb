SELECT fact_month, count(DISTINCT listing_id) AS active_listings
FROM fact_listing_monthly
WHERE active_flag
GROUP BY 1
