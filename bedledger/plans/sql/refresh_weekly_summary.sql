SELECT collection_week, count(*) AS records, count(row_id) AS records_added,
    sum(adult_used) + sum(child_used) AS all_used, sum(covid) AS used_covid,
    CASE records_added WHEN records THEN 'new' WHEN 0 THEN 'unchanged' ELSE 'changed' END AS status
FROM (
    SELECT * FROM beds
    UNION ALL BY NAME
    SELECT * FROM usable ANTI JOIN beds USING (hospital, collection_week)
    WHERE hospital IN (SELECT hospital_pk FROM hospitals)
    QUALIFY row_number() OVER (PARTITION BY hospital, collection_week ORDER BY row_id) = 1
)
GROUP BY collection_week
