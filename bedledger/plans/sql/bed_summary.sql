SELECT collection_week, sum(adult_beds) AS total_adult, sum(child_beds) AS total_pediatric,
    sum(adult_used) AS used_adult, sum(child_used) AS used_pediatric,
    used_adult + used_pediatric AS used, sum(covid) AS used_covid
FROM beds
GROUP BY collection_week
