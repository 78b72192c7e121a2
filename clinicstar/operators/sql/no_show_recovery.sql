WITH missed AS (
    SELECT f.AppointmentID, f.ClinicID,
           (SELECT min(r.AppointmentDate) FROM fact_rows r
            WHERE r.PatientID = f.PatientID AND r.IsCompleted AND r.AppointmentDate > f.AppointmentDate
              AND r.AppointmentDate <= f.AppointmentDate + 90) - f.AppointmentDate AS days
    FROM fact_rows f
    WHERE f.IsNoShow AND f.AppointmentDate BETWEEN DATE '2024-08-24' AND DATE '2026-02-24' - 90
)
SELECT c.ClinicName, count(*) AS no_shows, count(*) FILTER (WHERE days <= 30) AS returned_30, count(days) AS returned_90,
       CAST(count(*) FILTER (WHERE days <= 30) AS DOUBLE) / count(*) AS return_rate_30,
       CAST(count(days) AS DOUBLE) / count(*) AS return_rate_90, avg(days) AS avg_days_to_return
FROM missed JOIN clinics c USING (ClinicID) GROUP BY c.ClinicName
