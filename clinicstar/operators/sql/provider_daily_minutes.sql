SELECT ProviderID, AppointmentDate, ProviderName, CAST(count(*) AS BIGINT) AS appointments,
       CAST(sum(DurationMins) AS BIGINT) AS booked_minutes,
       CAST(coalesce(sum(DurationMins) FILTER (WHERE IsCompleted), 0) AS BIGINT) AS completed_minutes,
       CAST(coalesce(sum(DurationMins) FILTER (WHERE IsNoShow), 0) AS BIGINT) AS no_show_minutes
FROM cal_fact GROUP BY ProviderID, AppointmentDate, ProviderName
