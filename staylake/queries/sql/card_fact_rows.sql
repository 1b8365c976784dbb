SELECT *
FROM fact_listing_monthly
WHERE active_flag AND fact_month = (SELECT max(fact_month) FROM fact_listing_monthly)
