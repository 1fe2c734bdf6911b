WITH sent AS (
    SELECT hospital, collection_week, file_id, measures, adult_used, child_used, covid
    FROM usable WHERE hospital IN (SELECT hospital_pk FROM hospitals)
    QUALIFY row_id = max(row_id) OVER (PARTITION BY hospital, collection_week, file_id)
),
every_row AS (
    SELECT * FROM sent
    UNION ALL
    SELECT hospital, collection_week, NULL, measures, adult_used, child_used, covid FROM beds
),
known AS (
    SELECT collection_week, v.file_id, hospital,
        last(r ORDER BY r.file_id NULLS FIRST) AS later,
        last(r ORDER BY r.file_id NULLS FIRST)
            FILTER (r.file_id IS DISTINCT FROM v.file_id) AS earlier
    FROM (SELECT DISTINCT collection_week, file_id FROM sent) v
    JOIN every_row r USING (collection_week)
    WHERE r.file_id IS NULL OR r.file_id <= v.file_id
    GROUP BY ALL
)
SELECT collection_week, file_id,
    lead(file_id) OVER (PARTITION BY collection_week ORDER BY file_id) AS superseded_by,
    count(*) AS records, count(*) FILTER (earlier IS NULL) AS added,
    count(*) FILTER (earlier IS NOT NULL AND earlier.measures IS DISTINCT FROM later.measures)
        AS revised,
    sum(later.adult_used) + sum(later.child_used) AS all_used, sum(later.covid) AS used_covid,
    sum(earlier.covid) AS previous_covid
FROM known
GROUP BY collection_week, file_id
