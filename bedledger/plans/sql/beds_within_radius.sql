SELECT hospital_pk, count(*) - 1 AS neighbours, count(b.hospital) AS reporting,
    coalesce(sum(b.adult_beds) FILTER (b.adult_beds >= 0), 0) AS adult_beds,
    coalesce(sum(b.icu_beds) FILTER (b.icu_beds >= 0), 0) AS icu_beds
FROM distances LEFT JOIN latest_beds b ON b.hospital = nullif(other, hospital_pk)
WHERE km <= 25
GROUP BY hospital_pk
