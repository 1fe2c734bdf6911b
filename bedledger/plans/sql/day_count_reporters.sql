SELECT hospital, count(*) AS weeks, avg(adult_beds) FILTER (adult_beds > 0) AS mean_beds,
    avg(adult_used) AS mean_reported,
    CASE WHEN count(*) < 5 THEN 'few_weeks' WHEN mean_beds > 14 THEN 'likely'
         ELSE 'small_hospital' END AS finding
FROM beds
WHERE adult_used >= 0
GROUP BY hospital
HAVING bool_and(adult_used IN (0, 1, 2, 3, 4, 5, 6, 7))
