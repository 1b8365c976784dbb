SELECT listing_neighbourhood, superhost_rate::DOUBLE AS superhost_rate
FROM mart_listing_neighbourhood
QUALIFY month_year = max(month_year) OVER ()
