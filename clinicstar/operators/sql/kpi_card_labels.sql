WITH m AS (
    SELECT CAST(sum(NoShowRatePct) AS DOUBLE) / nullif(count(*), 0) AS v0,
           CAST(sum(CancelRatePct) AS DOUBLE) / nullif(count(*), 0) AS v1,
           CAST(sum(AvgWaitDays) AS DOUBLE) / nullif(count(*), 0) AS v2
    FROM kpi
)
SELECT 'No-Show Rate' AS card, v0 AS value, format('{:,.1f}%', round(v0, 1)) AS label FROM m
UNION ALL SELECT 'Cancel Rate', v1, format('{:,.2f}%', round(v1, 2)) FROM m
UNION ALL SELECT 'Utilization', v2, format('{:,.2f}%', round(v2, 2)) FROM m
