SELECT ClinicName, CAST(count(*) AS BIGINT) AS appointments,
       CAST(count(*) FILTER (WHERE lower(rtrim(Status)) = 'noshow') AS DOUBLE) / count(*) AS no_show_rate,
       CAST(count(*) FILTER (WHERE lower(rtrim(Status)) = 'completed') AS DOUBLE) / count(*) AS utilization_rate,
       CAST(count(*) FILTER (WHERE lower(rtrim(Status)) = 'canceled') AS DOUBLE) / count(*) AS cancel_rate,
       avg(CAST(WaitDays AS DOUBLE)) AS avg_wait_days
FROM detail GROUP BY ClinicName
