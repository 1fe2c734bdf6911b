SELECT state, collection_week, count(*) AS hospital_count, count(b.hospital) AS reporting,
    count(covid) AS reporting_covid, reporting / hospital_count AS coverage
FROM (SELECT hospital_pk AS hospital, state, collection_week FROM hospitals, weeks)
LEFT JOIN beds b USING (hospital, collection_week)
GROUP BY state, collection_week
