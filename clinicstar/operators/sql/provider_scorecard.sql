SELECT ProviderID, ProviderName, Specialty, ActiveFlag, CAST(count(*) AS BIGINT) AS appointments,
       CAST(count(*) FILTER (WHERE IsCompleted) AS BIGINT) AS completed,
       CAST(count(*) FILTER (WHERE IsNoShow) AS BIGINT) AS no_shows,
       CAST(count(*) FILTER (WHERE IsCanceled) AS BIGINT) AS canceled,
       CAST(count(*) FILTER (WHERE IsCompleted) AS DOUBLE) / count(*) AS completion_rate,
       CAST(count(*) FILTER (WHERE IsNoShow) AS DOUBLE) / count(*) AS no_show_rate,
       CAST(count(*) FILTER (WHERE IsCanceled) AS DOUBLE) / count(*) AS cancel_rate,
       avg(CAST(WaitDays AS DOUBLE)) AS avg_wait_days,
       CAST(sum(DurationMins) AS BIGINT) AS booked_minutes,
       CAST(count(DISTINCT ClinicID) AS BIGINT) AS clinics
FROM cal_fact GROUP BY ProviderID, ProviderName, Specialty, ActiveFlag
