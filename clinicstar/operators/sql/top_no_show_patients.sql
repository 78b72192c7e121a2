WITH p AS (
    SELECT PatientID, count(*) FILTER (WHERE IsNoShow) AS no_shows, count(*) AS appointments
    FROM fact_rows GROUP BY PatientID
)
SELECT CAST(row_number() OVER (ORDER BY no_shows DESC, appointments DESC, PatientID) AS INTEGER) AS rank,
       PatientID, CAST(no_shows AS BIGINT) AS no_shows, CAST(appointments AS BIGINT) AS appointments
FROM p WHERE no_shows > 0
ORDER BY rank LIMIT 100
