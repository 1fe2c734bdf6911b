WITH totals AS (
    SELECT state, b.collection_week, sum(b.covid) AS covid_beds, count(a.covid) AS matched,
        sum(b.covid) FILTER (a.covid IS NOT NULL) / nullif(sum(a.covid), 0) AS growth
    FROM beds b JOIN hospitals ON b.hospital = hospital_pk
    LEFT JOIN (SELECT * FROM beds WHERE covid >= 0) a
        ON a.hospital = b.hospital AND a.collection_week = b.collection_week - 7
    WHERE b.covid >= 0
    GROUP BY state, b.collection_week
)
SELECT *, avg(covid_beds) OVER (in_order RANGE INTERVAL 27 DAYS PRECEDING) AS moving_average,
    7 * sum(covid_beds) OVER in_order AS bed_days_to_date
FROM totals
WINDOW in_order AS (PARTITION BY state ORDER BY collection_week)
