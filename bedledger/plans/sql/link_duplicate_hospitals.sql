WITH RECURSIVE links AS (
    SELECT a.hospital_pk, b.hospital_pk AS other
    FROM spellings a JOIN spellings b USING (zip)
    WHERE a.hospital_name = b.hospital_name OR a.address = b.address
),
reach (hospital_pk, other) AS (
    SELECT hospital_pk, hospital_pk FROM hospitals
    UNION
    SELECT reach.hospital_pk, links.other FROM reach JOIN links ON links.hospital_pk = reach.other
)
SELECT hospital_pk, min(other) AS facility_pk, count(*) AS members FROM reach GROUP BY hospital_pk
