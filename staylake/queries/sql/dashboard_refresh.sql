SELECT 'card_active_listings' AS card, '' AS label_1, '' AS label_2, '' AS label_3,
    active_listings::DOUBLE AS value
FROM card_active_listings
UNION ALL SELECT 'card_estimated_revenue', '', '', '', #1 FROM card_estimated_revenue
UNION ALL SELECT 'card_active_trend', #1::VARCHAR, '', '', #2 FROM card_active_trend
UNION ALL SELECT 'card_neighbourhood_revenue', #1, '', '', #2 FROM card_neighbourhood_revenue
UNION ALL SELECT 'card_neighbourhood_median_price', #1, '', '', #2 FROM card_neighbourhood_median_price
UNION ALL SELECT 'card_superhost_rate', #1, '', '', #2 FROM card_superhost_rate
UNION ALL SELECT 'card_host_lga_revenue', #1, '', '', #2 FROM card_host_lga_revenue
UNION ALL SELECT 'card_property_performance', #1, #2, '', #3 FROM card_property_performance
UNION ALL SELECT 'card_property_occupancy', #1, #2, #3::VARCHAR, #4 FROM card_property_occupancy
