SELECT CAST(date_trunc('month', AppointmentDate) AS DATE) AS visit_month, CAST(count(*) AS BIGINT) AS row_count
FROM current_appt GROUP BY 1
