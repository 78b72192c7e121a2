SELECT AppointmentDate, ClinicName, CAST(count(*) AS BIGINT) AS ApptCount,
       CAST(count(*) FILTER (WHERE IsCompleted) AS BIGINT) AS CompletedCount,
       CAST(count(*) FILTER (WHERE IsNoShow) AS BIGINT) AS NoShowCount,
       CAST(count(*) FILTER (WHERE IsCanceled) AS BIGINT) AS CancelCount,
       CAST(count(*) FILTER (WHERE IsRescheduled) AS BIGINT) AS RescheduledCount,
       CAST(sum(DurationMins) AS BIGINT) AS booked_minutes,
       CAST(coalesce(sum(DurationMins) FILTER (WHERE IsCompleted), 0) AS BIGINT) AS completed_minutes
FROM cal_fact GROUP BY AppointmentDate, ClinicName
