SELECT AppointmentID, AppointmentDate, BookedDate,
       AppointmentDate BETWEEN DATE '2024-08-24' AND DATE '2026-03-26' AS in_kpi
FROM fact_rows
WHERE NOT (AppointmentDate BETWEEN DATE '2024-08-24' AND DATE '2026-03-26'
           AND BookedDate BETWEEN DATE '2024-08-24' AND DATE '2026-03-26')
