WITH delivered AS (
    SELECT file_id, row_id, feed, hospital_pk, location_fault, bed_fault AS bad_fact, reasons,
        CASE WHEN has_measures THEN collection_week END AS fact_date
    FROM weekly JOIN file_days USING (file_id)
    WHERE feed = 'weekly'
    UNION ALL
    SELECT file_id, row_id, feed, hospital_pk, false, bad_rating, reasons, day
    FROM quality JOIN file_days USING (file_id, day)
    WHERE feed = 'quality'
),
judged AS (
    SELECT *,
        min(file_id) FILTER (NOT location_fault AND hospital_pk IS NOT NULL)
            OVER (PARTITION BY hospital_pk) AS inserting_file,
        (was_stored OR file_id >= inserting_file) AND NOT bad_fact AS offered,
        bool_or(location_fault) OVER in_file AS spoilt,
        bool_or(reasons <> '') OVER in_file AS quarantined
    FROM (SELECT *, hospital_pk IN (SELECT hospital_pk FROM hospitals) AS was_stored FROM delivered)
    WINDOW in_file AS (PARTITION BY hospital_pk, file_id)
),
appended AS (
    SELECT DISTINCT ON (feed, hospital_pk, fact_date) feed, row_id, true AS is_new
    FROM judged ANTI JOIN (
        SELECT 'weekly', hospital, collection_week FROM beds
        UNION ALL SELECT 'quality', hospital, day FROM ratings
    ) facts (feed, hospital_pk, fact_date) USING (feed, hospital_pk, fact_date)
    WHERE offered AND fact_date IS NOT NULL
    ORDER BY file_id, row_id
)
SELECT file_id, feed,
    CASE WHEN feed = 'quality' AND day IS NULL THEN 'refused' ELSE 'loaded' END AS status,
    count(row_id) AS rows_read,
    count(DISTINCT hospital_pk) FILTER (NOT was_stored AND file_id = inserting_file)
        AS hospitals_inserted,
    count(*) FILTER (NOT spoilt AND (was_stored OR file_id > inserting_file)) AS hospitals_updated,
    count(is_new) AS facts_inserted, count(*) FILTER (offered) - count(is_new) AS facts_skipped,
    count(*) FILTER (quarantined) AS rows_quarantined
FROM file_days
LEFT JOIN (FROM judged LEFT JOIN appended USING (feed, row_id)) USING (file_id, feed)
GROUP BY file_id, feed, day
