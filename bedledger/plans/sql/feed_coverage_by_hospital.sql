SELECT hospital_pk, bool_or(source = 'store') AS stored,
    count(*) FILTER (source = 'weekly') AS weekly_rows,
    count(DISTINCT file_id) FILTER (source = 'weekly') AS weekly_files,
    count(*) FILTER (source = 'quality') AS quality_rows,
    count(DISTINCT file_id) FILTER (source = 'quality') AS quality_files,
    CASE WHEN weekly_rows > 0 AND quality_rows > 0 THEN 'both'
         WHEN weekly_rows > 0 THEN 'weekly_only'
         WHEN quality_rows > 0 THEN 'quality_only' ELSE 'neither' END AS coverage
FROM (
    SELECT 'store' AS source, hospital_pk, NULL AS file_id FROM hospitals
    UNION ALL SELECT 'weekly', hospital_pk, file_id FROM weekly
    UNION ALL SELECT 'quality', hospital_pk, file_id FROM quality
)
WHERE hospital_pk IS NOT NULL
GROUP BY hospital_pk
