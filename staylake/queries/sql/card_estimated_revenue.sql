SELECT sum(revenue_active)::DECIMAL(20, 2) AS estimated_revenue FROM fact_listing_monthly
