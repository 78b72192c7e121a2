WITH firsts AS (
    SELECT PatientID, CAST(date_trunc('month', min(AppointmentDate)) AS DATE) AS m FROM fact_rows GROUP BY PatientID
), visiting AS (
    SELECT CAST(date_trunc('month', AppointmentDate) AS DATE) AS m, count(DISTINCT PatientID) AS n
    FROM fact_rows GROUP BY 1
)
SELECT v.m AS visit_month, CAST(coalesce(f.n, 0) AS BIGINT) AS new_patients, CAST(v.n AS BIGINT) AS visiting_patients
FROM visiting v LEFT JOIN (SELECT m, count(*) AS n FROM firsts GROUP BY m) f ON f.m = v.m
