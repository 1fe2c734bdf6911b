SELECT hospital_pk, hospital_name, longitude, latitude, address, city, state,
    abs(difference) AS changes
FROM covid_steps JOIN hospitals ON hospital = hospital_pk
WHERE collection_week = (SELECT max(collection_week) FROM weeks)
QUALIFY rank() OVER (ORDER BY changes DESC) = 1
