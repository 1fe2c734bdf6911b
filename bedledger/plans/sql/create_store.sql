WITH cells AS (
    SELECT 'hospitals' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM hospitals)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'ratings', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM ratings)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'hospital_beds', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM hospital_beds)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT c.table_name, c.column_name, ordinal_position::INTEGER AS position,
    CASE c.data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
         ELSE lower(c.data_type) END AS data_type,
    count(cells.column_name) AS row_count, count(cell) AS filled,
    count(DISTINCT cell) AS distinct_values
FROM information_schema.columns c LEFT JOIN cells USING (table_name, column_name)
WHERE c.table_name IN ('hospitals', 'ratings', 'hospital_beds')
GROUP BY ALL
