SELECT host_neighbourhood_lga, avg(estimated_revenue_per_host) AS revenue_per_host
FROM mart_host_lga
GROUP BY ALL
