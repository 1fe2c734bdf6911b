SELECT ownership, type, collection_week, count(*) AS records,
    sum(adult_used) + sum(child_used) AS used,
    sum(adult_beds) + sum(child_beds) AS total, used / nullif(total, 0) AS utilization
FROM beds JOIN hospitals ON hospital = hospital_pk
GROUP BY ownership, type, collection_week
