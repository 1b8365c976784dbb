SELECT listing_neighbourhood, avg_estimated_revenue_per_active_listing::DOUBLE AS revenue_per_active_listing
FROM mart_listing_neighbourhood
QUALIFY month_year = max(month_year) OVER ()
