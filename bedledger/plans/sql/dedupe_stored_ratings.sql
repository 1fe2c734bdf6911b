SELECT r.id, r.day, r.rating, r.hospital, greatest(count(o.id), 1) AS copies,
    bool_or(o.id IS NOT NULL AND o.rating IS DISTINCT FROM r.rating) AS conflicting
FROM ratings r LEFT JOIN ratings o ON o.hospital = r.hospital AND o.day = r.day
WHERE r.hospital IS NULL OR r.day IS NULL
   OR r.id IN (SELECT min(id) FROM ratings GROUP BY hospital, day)
GROUP BY r.id, r.day, r.rating, r.hospital
