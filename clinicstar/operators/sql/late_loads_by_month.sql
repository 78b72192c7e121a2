SELECT CAST(date_trunc('month', AppointmentDate) AS DATE) AS visit_month, CAST(count(*) AS BIGINT) AS "rows",
       CAST(count(*) FILTER (WHERE date_diff('day', AppointmentDate, CAST(CreatedAt AS DATE)) > 0) AS BIGINT) AS late_rows,
       CAST(count(*) FILTER (WHERE date_diff('day', AppointmentDate, CAST(CreatedAt AS DATE)) > 0) AS DOUBLE) / count(*)
           AS late_share,
       CAST(max(greatest(date_diff('day', AppointmentDate, CAST(CreatedAt AS DATE)), 0)) AS INTEGER) AS max_days_late
FROM appointments WHERE AppointmentDate IS NOT NULL AND CreatedAt IS NOT NULL
GROUP BY 1
