WITH points AS (
    SELECT state, covid AS x, icu_covid AS y,
        sum(x * y) OVER in_state / nullif(sum(x * x) OVER in_state, 0) AS fitted
    FROM beds JOIN hospitals ON hospital = hospital_pk
    WHERE covid >= 0 AND icu_covid >= 0
    WINDOW in_state AS (PARTITION BY state)
)
SELECT state, records, slope, CASE WHEN error < 0.0001 THEN 0 ELSE error END AS rmse
FROM (
    SELECT state, count(*) AS records, any_value(fitted) AS slope,
        sqrt(avg((y - fitted * x) ^ 2)) AS error
    FROM points
    GROUP BY state
)
