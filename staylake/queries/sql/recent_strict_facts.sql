SELECT *
FROM fact_strict_grain
QUALIFY date_diff('month', fact_month, max(fact_month) OVER ()) < 12
