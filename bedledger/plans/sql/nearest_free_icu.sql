WITH units AS (
    SELECT hospital_pk, icu_used / icu_beds AS occupancy, icu_beds - icu_used AS free_beds
    FROM latest_beds JOIN hospitals ON hospital = hospital_pk
    WHERE icu_beds > 0 AND icu_used >= 0 AND longitude IS NOT NULL AND latitude IS NOT NULL
),
nearest AS (
    SELECT DISTINCT ON (d.hospital_pk) d.hospital_pk, other, km, free_beds
    FROM distances d JOIN units ON units.hospital_pk = other
    WHERE km <= 50 AND occupancy < 0.9 AND free_beds >= 1
    ORDER BY km, other
)
SELECT hospital_pk, occupancy, other AS nearest_pk, km AS distance_km, nearest.free_beds
FROM units LEFT JOIN nearest USING (hospital_pk)
WHERE occupancy >= 0.9
