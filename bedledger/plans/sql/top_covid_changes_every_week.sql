SELECT collection_week, previous_week, hospital_pk, hospital_name, state, difference,
    row_number() OVER (PARTITION BY collection_week ORDER BY abs(difference) DESC, hospital_pk)
        ::INTEGER AS place
FROM covid_steps JOIN hospitals ON hospital = hospital_pk
QUALIFY place <= 10
