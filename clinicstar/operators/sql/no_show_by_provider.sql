SELECT ProviderName,
       CAST(sum(NoShowRatePct) AS DOUBLE) / count(*) AS avg_no_show_pct,
       CAST(sum(NoShowCount) AS DOUBLE) / sum(ApptCount) AS pooled_no_show_rate,
       CAST(row_number() OVER (ORDER BY ProviderName COLLATE "binary" DESC) AS INTEGER) AS position
FROM kpi GROUP BY ProviderName
