SELECT min(collection_week) AS first_week, max(collection_week) AS last_week FROM beds
