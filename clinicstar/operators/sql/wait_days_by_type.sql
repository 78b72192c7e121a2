SELECT ApptTypeName, CAST(count(*) AS BIGINT) AS appointments, min(WaitDays) AS min_wait, max(WaitDays) AS max_wait,
       avg(CAST(WaitDays AS DOUBLE)) AS avg_wait_days,
       CAST(count(*) FILTER (WHERE WaitDays = 0) AS DOUBLE) / count(*) AS same_day_share
FROM cal_fact GROUP BY ApptTypeName
