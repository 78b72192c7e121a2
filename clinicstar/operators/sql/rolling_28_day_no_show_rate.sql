WITH days AS (
    SELECT CAST(d AS DATE) AS d FROM range(DATE '2024-08-24', DATE '2026-03-27', INTERVAL 1 DAY) t(d)
), w AS (
    SELECT c.ClinicName, days.d, count(*) AS n, count(*) FILTER (WHERE c.IsNoShow) AS ns
    FROM days JOIN cal_fact c ON c.AppointmentDate BETWEEN days.d - 27 AND days.d
    GROUP BY ALL
)
SELECT ClinicName, d AS "Date", CAST(n AS BIGINT) AS appointments, CAST(ns AS BIGINT) AS no_shows,
       CAST(ns AS DOUBLE) / n AS rolling_no_show_rate
FROM w
