-- Census column names and the names under which the warehouse publishes them.
SELECT lga_code_2016 AS lga_code,
    tot_p_m AS total_population_male,
    tot_p_f AS total_population_female,
    tot_p_p AS total_population_person,
    COLUMNS('^age_.*_p$')
FROM census_people
