SELECT CAST(sum(CancelRatePct) AS DOUBLE) / nullif(count(*), 0) AS card_cancel_pct,
       CAST(sum(CancelCount) AS DOUBLE) * 100.0 / sum(ApptCount) AS pooled_cancel_pct,
       CAST(count(*) AS BIGINT) AS kpi_rows
FROM kpi
