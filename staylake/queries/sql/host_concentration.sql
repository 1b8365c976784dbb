SELECT if(areas = 1, 'Concentrated (Single LGA)', 'Distributed (Multiple LGAs)') AS distribution_type,
    count(*) AS host_count,
    (round(10000 * count(*) / sum(count(*)) OVER ()) / 100)::DECIMAL(5, 2) AS percentage
FROM recent_host_totals
WHERE host_is = 'version' AND located_listings > 1
GROUP BY 1
