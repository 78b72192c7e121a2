SELECT ClinicName, CAST(count(AppointmentID) AS BIGINT) AS appointments,
       CAST(count(*) FILTER (WHERE Status = 'NoShow') AS BIGINT) AS no_show_count,
       CAST(count(*) FILTER (WHERE Status = 'NoShow') AS DOUBLE) / nullif(count(AppointmentID), 0) AS no_show_rate
FROM detail GROUP BY ClinicName
