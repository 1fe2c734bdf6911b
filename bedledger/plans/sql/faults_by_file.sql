SELECT feed, file_id, count(*) AS rows_read, fault,
    count(*) FILTER (contains(reasons, fault)) AS faulty_rows, faulty_rows / rows_read AS share
FROM (
    SELECT 'weekly' AS feed, file_id, reasons,
        unnest(['null_key', 'bad_point', 'bad_longitude', 'bad_latitude', 'bad_zip', 'bad_week',
                'bad_measure']) AS fault
    FROM weekly
    UNION ALL
    SELECT 'quality', file_id, reasons, unnest(['null_key', 'bad_rating']) FROM quality
)
GROUP BY feed, file_id, fault
