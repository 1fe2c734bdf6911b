SELECT rating, sum(adult_used) + sum(child_used) AS used,
    sum(adult_beds) + sum(child_beds) AS total, used / nullif(total, 0) AS fraction
FROM latest_beds JOIN ratings USING (hospital)
WHERE day = (SELECT max(day) FROM ratings)
GROUP BY rating
