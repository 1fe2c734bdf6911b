SELECT collection_week, rating, count(*) AS records,
    sum(adult_used) + sum(child_used) AS used,
    sum(adult_beds) + sum(child_beds) AS total, used / nullif(total, 0) AS fraction
FROM beds b ASOF LEFT JOIN (
    SELECT DISTINCT ON (hospital, day) * FROM ratings WHERE day IS NOT NULL ORDER BY id
) r ON r.hospital = b.hospital AND day <= collection_week
GROUP BY collection_week, rating
