WITH RECURSIVE links AS MATERIALIZED (SELECT hospital_pk, other FROM distances WHERE km <= 10),
reach (hospital_pk, other) AS (
    SELECT hospital_pk, other FROM links WHERE hospital_pk = other
    UNION
    SELECT reach.hospital_pk, links.other FROM reach JOIN links ON links.hospital_pk = reach.other
)
SELECT hospital_pk, min(other) AS area_pk, count(*) AS members,
    sum(greatest(adult_beds, 0)) AS area_beds,
    sum(greatest(adult_beds, 0)) FILTER (other = hospital_pk) / nullif(area_beds, 0) AS bed_share
FROM reach LEFT JOIN latest_beds ON hospital = other
GROUP BY hospital_pk
