SELECT collection_week, sum(adult_used) + sum(child_used) AS all_used, sum(covid) AS used_covid
FROM beds
GROUP BY collection_week
