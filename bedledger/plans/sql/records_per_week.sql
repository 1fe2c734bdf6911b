SELECT count(*) AS records, collection_week FROM beds GROUP BY collection_week
