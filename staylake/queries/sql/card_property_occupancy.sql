SELECT property_type, room_type, accommodates, sum(total_stays)::BIGINT AS total_stays
FROM mart_property_type
GROUP BY ALL
