SELECT state, collection_week, share AS utilization,
    row_number() OVER (PARTITION BY state ORDER BY collection_week)::INTEGER AS point_no
FROM state_weeks
WHERE state IN ('QA', 'QD', 'QE') AND share IS NOT NULL
