SELECT count(DISTINCT listing_id) AS active_listings FROM fact_listing_monthly WHERE active_flag
