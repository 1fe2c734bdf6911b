SELECT column_name, text AS value, count(*) AS rows_estimate,
    (SELECT count(*) FROM weekly_feed) AS total_rows
FROM weekly_cells
WHERE source = 'feed' AND column_name IN ('hospital_pk', 'state', 'city', 'zip')
  AND text IS NOT NULL
GROUP BY column_name, text
HAVING 100 * count(*) >= (SELECT count(*) FROM weekly_feed)
