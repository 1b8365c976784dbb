SELECT listing_neighbourhood, median_price::DOUBLE AS median_price
FROM mart_listing_neighbourhood
QUALIFY month_year = max(month_year) OVER ()
