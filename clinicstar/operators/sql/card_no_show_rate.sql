SELECT CAST(sum(NoShowRatePct) AS DOUBLE) / nullif(count(*), 0) AS card_no_show_pct,
       CAST(sum(NoShowCount) AS DOUBLE) * 100.0 / sum(ApptCount) AS pooled_no_show_pct,
       CAST(count(*) AS BIGINT) AS kpi_rows
FROM kpi
