SELECT property_type, room_type,
    avg(avg_estimated_revenue_per_active_listing) AS revenue_per_active_listing
FROM mart_property_type
GROUP BY ALL
