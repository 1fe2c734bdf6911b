SELECT state, 7 * sum(covid) AS covid_bed_days,
    (SELECT min(collection_week) FROM weeks) AS first_week,
    (SELECT max(collection_week) FROM weeks) AS last_week
FROM beds JOIN hospitals ON hospital = hospital_pk
WHERE state IS NOT NULL AND covid IS NOT NULL
GROUP BY state
