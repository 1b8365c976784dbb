WITH age_groups AS (
    SELECT lga_code_2016, area, nullif(tot_p_p, 0) AS everyone,
        age_0_4_yr_p + age_5_14_yr_p + age_15_19_yr_p AS pct_age_0_19,
        age_20_24_yr_p + age_25_34_yr_p + age_35_44_yr_p AS pct_age_20_44,
        age_45_54_yr_p + age_55_64_yr_p AS pct_age_45_64,
        age_65_74_yr_p + age_75_84_yr_p + age_85ov_p AS pct_age_65_plus
    FROM people_numbers
)
SELECT lga_code_2016 AS lga_code, TRY_CAST(area AS INTEGER) AS lga_number,
    (round(1000 * COLUMNS('^pct_') / everyone) / 10)::DECIMAL(18, 1)
FROM age_groups
