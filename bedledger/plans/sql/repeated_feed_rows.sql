SELECT hospital AS hospital_pk, collection_week, count(*) AS row_count,
    count(DISTINCT file_id) AS file_count, count(DISTINCT measures) AS versions,
    min(row_id) AS first_row_id, max(row_id) AS last_row_id
FROM usable
GROUP BY hospital, collection_week
HAVING count(*) > 1
