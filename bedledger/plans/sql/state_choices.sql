SELECT state, count(*) AS weeks, min(collection_week) AS first_week,
    max(collection_week) AS last_week
FROM state_weeks
WHERE state IS NOT NULL AND share IS NOT NULL
GROUP BY state
