SELECT source_table, hospital, count(*) AS row_count
FROM (
    SELECT 'hospital_beds', hospital FROM beds
    UNION ALL SELECT 'ratings', hospital FROM ratings
    UNION ALL SELECT 'weekly_feed', hospital_pk FROM weekly
    UNION ALL SELECT 'quality_feed', hospital_pk FROM quality
) mentions (source_table, hospital)
WHERE hospital IS NOT NULL AND hospital NOT IN (SELECT hospital_pk FROM hospitals)
GROUP BY source_table, hospital
