WITH delays AS (
    SELECT collection_week, (min(received_at)::DATE - collection_week)::INTEGER AS delay,
        row_number() OVER (PARTITION BY collection_week ORDER BY delay) AS place,
        count(*) OVER (PARTITION BY collection_week) AS size,
        min(delay) OVER (PARTITION BY collection_week) AS least_delay
    FROM usable JOIN feed_files USING (file_id)
    GROUP BY hospital, collection_week
)
SELECT collection_week, count(*) AS hospital_count, min(delay) AS min_delay,
    min(delay) FILTER (2 * place >= size) AS median_delay,
    min(delay) FILTER (100 * place >= 99 * size) AS p99_delay, max(delay) AS max_delay,
    count(*) FILTER (delay > least_delay) AS late_hospitals
FROM delays
GROUP BY collection_week
