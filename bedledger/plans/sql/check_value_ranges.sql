SELECT source_table, column_name, count(v.column_name) - count(value) AS null_values,
    count(value) AS checked, count(*) FILTER (value <= above OR value >= below) AS violations,
    min(value) AS lowest, max(value) AS highest
FROM (VALUES
    ('hospitals', 'longitude', -180, 180), ('hospitals', 'latitude', -90, 90),
    ('weekly_feed', 'longitude', -180, 180), ('weekly_feed', 'latitude', -90, 90),
    ('ratings', 'rating', 0, NULL), ('quality_feed', 'rating', 0, NULL)
) rules (source_table, column_name, above, below)
LEFT JOIN (
    SELECT 'hospitals', 'longitude', longitude FROM hospitals
    UNION ALL SELECT 'hospitals', 'latitude', latitude FROM hospitals
    UNION ALL SELECT 'weekly_feed', 'longitude', longitude FROM weekly
    UNION ALL SELECT 'weekly_feed', 'latitude', latitude FROM weekly
    UNION ALL SELECT 'ratings', 'rating', rating FROM ratings
    UNION ALL SELECT 'quality_feed', 'rating', rating FROM quality
) v (source_table, column_name, value) USING (source_table, column_name)
GROUP BY source_table, column_name
