WITH true_keys AS (
    SELECT a.hospital_pk AS source_key, arg_max(b.hospital_pk, len(b.hospital_pk)) AS true_key
    FROM hospitals a JOIN hospitals b ON ltrim(a.hospital_pk, '0') = ltrim(b.hospital_pk, '0')
    WHERE regexp_full_match(a.hospital_pk, '[0-9]+') AND regexp_full_match(b.hospital_pk, '[0-9]+')
    GROUP BY a.hospital_pk
)
SELECT coalesce(true_key, b.hospital) AS hospital, collection_week,
    arg_max(b.hospital, len(b.hospital)) AS source_key, count(*) AS merged_rows,
    unnest(arg_max(measures, len(b.hospital)))
FROM beds b LEFT JOIN true_keys k ON k.source_key = b.hospital
GROUP BY 1, 2
