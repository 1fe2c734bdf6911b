WITH usual AS (
    SELECT hospital, count(*) AS weeks,
        list_sort(list(adult_beds))[(count(*) + 1) // 2] AS median_beds
    FROM beds
    WHERE adult_beds > 0
    GROUP BY hospital
    HAVING count(*) >= 5
)
SELECT hospital, collection_week, adult_beds, median_beds, adult_beds / median_beds AS ratio,
    usual.weeks
FROM beds JOIN usual USING (hospital)
WHERE adult_beds > 0 AND (adult_beds > 4 * median_beds OR 4 * adult_beds < median_beds)
