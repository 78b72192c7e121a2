SELECT Status, CAST(count(*) AS BIGINT) AS "rows",
       CASE lower(rtrim(Status)) WHEN 'completed' THEN 'Completed' WHEN 'noshow' THEN 'NoShow'
            WHEN 'canceled' THEN 'Canceled' WHEN 'rescheduled' THEN 'Rescheduled' END AS canonical
FROM appointments GROUP BY Status
