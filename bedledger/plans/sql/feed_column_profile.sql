SELECT file_id, column_name, count(*) FILTER (text IS NULL AND NOT is_suppressed) AS blank,
    count(*) FILTER (is_suppressed) AS suppressed,
    count(text) FILTER (NOT readable) AS unreadable, count(text) FILTER (readable) AS good,
    count(DISTINCT text) FILTER (readable) AS distinct_good
FROM (
    SELECT c.file_id, column_name, text, suppressed AS is_suppressed,
        CASE WHEN column_name = 'collection_week' THEN collection_week IS NOT NULL
             WHEN column_name = 'zip' THEN zip IS NOT NULL
             WHEN column_name = 'geocoded_hospital_address' THEN is_point
             WHEN column_name LIKE '%7_day%' THEN number IS NOT NULL
             ELSE true END AS readable
    FROM weekly_cells c JOIN weekly USING (source, row_id)
    WHERE column_name <> 'state'
)
GROUP BY file_id, column_name
