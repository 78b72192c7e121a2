SELECT CAST((dayofyear("Date") + dayofweek(date_trunc('year', "Date")) + 1 - 2) // 7 + 1 AS INTEGER) AS Week,
       CAST(sum(NoShowCount) AS BIGINT) AS no_show_count, CAST(sum(ApptCount) AS BIGINT) AS appt_count,
       CAST(sum(NoShowCount) AS DOUBLE) / sum(ApptCount) AS no_show_rate
FROM kpi GROUP BY 1
