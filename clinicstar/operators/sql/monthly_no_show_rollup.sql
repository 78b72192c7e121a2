SELECT "Year", "Month", CAST(sum(ApptCount) AS BIGINT) AS appt_count,
       CAST(sum(NoShowCount) AS BIGINT) AS no_show_count,
       CAST(sum(NoShowCount) AS DOUBLE) / sum(ApptCount) AS no_show_rate
FROM kpi GROUP BY 1, 2
