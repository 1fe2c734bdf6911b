WITH known AS (
    SELECT hospital_pk, CASE WHEN state NOT IN ('None', 'nan') THEN state END AS state,
        CASE WHEN zip BETWEEN 0 AND 99999 THEN lpad(zip::VARCHAR, 5, '0') END AS code
    FROM hospitals
),
ballots AS (
    SELECT a.hospital_pk, b.state,
        list_max([n FOR n IN [2, 3, 4, 5] IF a.code[:n] = b.code[:n]]) AS digits
    FROM known a JOIN known b ON a.code[:2] = b.code[:2]
    WHERE a.state IS NULL AND b.state IS NOT NULL
    QUALIFY digits = max(digits) OVER (PARTITION BY a.hospital_pk)
),
elected AS (
    SELECT hospital_pk, state, digits, count(*) AS votes,
        (sum(count(*)) OVER (PARTITION BY hospital_pk))::BIGINT AS voters
    FROM ballots
    GROUP BY hospital_pk, state, digits
    QUALIFY row_number() OVER (PARTITION BY hospital_pk ORDER BY votes DESC, state) = 1
)
SELECT hospital_pk, coalesce(k.state, e.state) AS state,
    CASE WHEN k.state IS NOT NULL THEN 'stored' WHEN e.state IS NOT NULL THEN 'inferred'
         ELSE 'unknown' END AS origin,
    digits, voters, votes / voters AS share
FROM known k LEFT JOIN elected e USING (hospital_pk)
