SELECT table_name, hospital, key_date, count(*) FILTER (is_stored) AS stored_rows,
    count(*) FILTER (NOT is_stored) AS incoming_rows,
    CASE WHEN hospital IS NULL OR key_date IS NULL THEN 'null_key' ELSE 'duplicate' END AS violation
FROM (
    SELECT 'hospital_beds', hospital, collection_week, true FROM beds
    UNION ALL SELECT 'hospital_beds', hospital_pk, collection_week, false FROM weekly
    UNION ALL SELECT 'ratings', hospital, day, true FROM ratings
    UNION ALL SELECT 'ratings', hospital_pk, day, false FROM quality
) fact_keys (table_name, hospital, key_date, is_stored)
GROUP BY table_name, hospital, key_date
HAVING count(*) > 1 OR violation = 'null_key'
