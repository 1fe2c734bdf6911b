WITH grid AS (
    SELECT hospital, collection_week, b.hospital IS NULL AS missed,
        count(b.hospital) OVER (PARTITION BY hospital ORDER BY collection_week) AS reports_so_far
    FROM (SELECT * FROM (SELECT DISTINCT hospital FROM beds), weeks)
    LEFT JOIN beds b USING (hospital, collection_week)
)
SELECT hospital, min(collection_week) AS gap_start, max(collection_week) AS gap_end,
    count(*) AS weeks_missed, gap_end = (SELECT max(collection_week) FROM weeks) AS still_open
FROM grid
WHERE missed AND reports_so_far > 0
GROUP BY hospital, reports_so_far
