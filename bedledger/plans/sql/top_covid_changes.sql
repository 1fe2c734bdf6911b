SELECT hospital_pk, hospital_name, city, state, abs(difference) AS changes,
    row_number() OVER (ORDER BY changes DESC, hospital_pk)::INTEGER AS place
FROM covid_steps JOIN hospitals ON hospital = hospital_pk
WHERE collection_week = (SELECT max(collection_week) FROM weeks)
QUALIFY place <= 10
