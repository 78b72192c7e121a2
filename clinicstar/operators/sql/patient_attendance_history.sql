SELECT PatientID, CAST(count(*) AS BIGINT) AS appointments,
       CAST(count(*) FILTER (WHERE IsCompleted) AS BIGINT) AS completed,
       CAST(count(*) FILTER (WHERE IsNoShow) AS BIGINT) AS no_shows,
       CAST(count(*) FILTER (WHERE IsCanceled) AS BIGINT) AS canceled,
       CAST(count(*) FILTER (WHERE IsRescheduled) AS BIGINT) AS rescheduled,
       min(AppointmentDate) AS first_visit, max(AppointmentDate) AS last_visit,
       CAST(count(*) FILTER (WHERE IsNoShow) AS DOUBLE) / count(*) AS no_show_rate
FROM fact_rows GROUP BY PatientID
