SELECT state, sum(covid) AS covid_beds
FROM beds JOIN hospitals ON hospital = hospital_pk
GROUP BY state
