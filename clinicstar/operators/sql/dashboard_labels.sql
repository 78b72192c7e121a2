WITH cells AS (
    SELECT dayname(AppointmentDate) || ' ' ||
           CASE WHEN CAST(substr(StartTime, 1, 2) AS INTEGER) < 10 THEN '8-10'
                WHEN CAST(substr(StartTime, 1, 2) AS INTEGER) < 12 THEN '10-12'
                WHEN CAST(substr(StartTime, 1, 2) AS INTEGER) < 14 THEN '12-2'
                WHEN CAST(substr(StartTime, 1, 2) AS INTEGER) < 16 THEN '2-4' ELSE '4-6' END AS mark,
           count(*) AS n, count(*) FILTER (WHERE Status = 'NoShow') AS ns
    FROM detail GROUP BY 1
),
tenths AS (
    SELECT 'provider' AS sheet, ProviderName AS mark,
           CAST((CAST(sum(NoShowRatePct) * 100 AS BIGINT) * 2 + 10 * count(*)) // (20 * count(*)) AS BIGINT) AS t
    FROM kpi GROUP BY ProviderName
    UNION ALL
    SELECT 'trend', CAST((dayofyear("Date") + dayofweek(date_trunc('year', "Date")) - 1) // 7 + 1 AS VARCHAR),
           CAST((2000 * sum(NoShowCount) + sum(ApptCount)) // (2 * sum(ApptCount)) AS BIGINT)
    FROM kpi GROUP BY 2
)
SELECT 'heatmap' AS sheet, mark, ((200 * ns + n) // (2 * n)) || '%' AS label FROM cells
UNION ALL
SELECT sheet, mark, (t // 10) || '.' || (t % 10) || '%' FROM tenths
