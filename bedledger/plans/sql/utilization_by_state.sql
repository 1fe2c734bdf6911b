SELECT state, collection_week, used / nullif(total, 0) AS utilization FROM state_weeks
