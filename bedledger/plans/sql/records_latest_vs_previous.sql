SELECT collection_week AS latest_week, count(*) AS latest_records,
    lag(collection_week) OVER in_order AS previous_week,
    lag(count(*)) OVER in_order AS previous_records
FROM beds
GROUP BY collection_week
WINDOW in_order AS (ORDER BY collection_week)
ORDER BY latest_week DESC
LIMIT 1
