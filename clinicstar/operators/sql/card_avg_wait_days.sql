SELECT (SELECT CAST(sum(AvgWaitDays) AS DOUBLE) / nullif(count(*), 0) FROM kpi) AS card_avg_wait_days,
       (SELECT avg(CAST(WaitDays AS DOUBLE)) FROM cal_fact) AS pooled_avg_wait_days,
       (SELECT CAST(count(*) AS BIGINT) FROM kpi) AS kpi_rows
