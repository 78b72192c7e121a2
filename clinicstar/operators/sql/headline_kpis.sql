SELECT CAST(count(*) AS BIGINT) AS appointments,
       CAST(count(*) FILTER (WHERE lower(rtrim(Status)) = 'noshow') AS DOUBLE) / nullif(count(*), 0) AS no_show_rate,
       CAST(count(*) FILTER (WHERE lower(rtrim(Status)) = 'completed') AS DOUBLE) / nullif(count(*), 0) AS utilization_rate,
       CAST(count(*) FILTER (WHERE lower(rtrim(Status)) = 'canceled') AS DOUBLE) / nullif(count(*), 0) AS cancel_rate,
       avg(CAST(WaitDays AS DOUBLE)) AS avg_wait_days
FROM detail
