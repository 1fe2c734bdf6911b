SELECT state, collection_week, share AS utilization
FROM state_weeks
WHERE state IS NOT NULL AND share IS NOT NULL
