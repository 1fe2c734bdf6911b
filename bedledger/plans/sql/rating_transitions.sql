WITH kept AS (
    SELECT DISTINCT ON (hospital, day) * FROM ratings
    WHERE hospital IS NOT NULL AND day IS NOT NULL ORDER BY id
),
steps AS (
    SELECT day AS from_day, lead(day) OVER (ORDER BY day) AS to_day
    FROM (SELECT DISTINCT day FROM kept)
    QUALIFY to_day IS NOT NULL
)
SELECT from_day, to_day,
    CASE WHEN a.id IS NULL THEN 'entered' WHEN b.id IS NULL THEN 'left' ELSE 'both' END AS presence,
    a.rating AS from_rating, b.rating AS to_rating, count(*) AS hospital_count
FROM (SELECT * FROM kept JOIN steps ON day = from_day) a
FULL JOIN (SELECT * FROM kept JOIN steps ON day = to_day) b USING (hospital, from_day, to_day)
GROUP BY ALL
