WITH s AS (
    SELECT CAST(year(AppointmentDate) AS INTEGER) AS "Year", CAST(month(AppointmentDate) AS INTEGER) AS "Month",
           ClinicName, count(*) AS n, count(*) FILTER (WHERE IsNoShow) AS ns,
           count(*) FILTER (WHERE IsCanceled) AS cx, count(*) FILTER (WHERE IsCompleted) AS c, sum(WaitDays) AS w
    FROM cal_fact GROUP BY ALL
)
SELECT "Year", "Month", ClinicName, CAST(n AS BIGINT) AS ApptCount,
       CAST(CAST((20000 * ns + n) // (2 * n) AS DECIMAL(38, 0)) / 100 AS DECIMAL(5, 2)) AS NoShowRatePct,
       CAST(CAST((20000 * cx + n) // (2 * n) AS DECIMAL(38, 0)) / 100 AS DECIMAL(5, 2)) AS CancelRatePct,
       CAST(CAST((20000 * c + n) // (2 * n) AS DECIMAL(38, 0)) / 100 AS DECIMAL(5, 2)) AS UtilizationPct,
       CAST(CAST(sign(w) * ((200 * abs(w) + n) // (2 * n)) AS DECIMAL(38, 0)) / 100 AS DECIMAL(10, 2)) AS AvgWaitDays
FROM s
