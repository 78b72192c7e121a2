WITH visits AS (
    SELECT AppointmentID AS id, ProviderID, AppointmentDate, epoch(CAST(StartTime AS TIME)) / 60 AS s,
           epoch(CAST(StartTime AS TIME)) / 60 + greatest(DurationMins, 0) AS e
    FROM fact_rows
    WHERE AppointmentDate BETWEEN DATE '2024-08-24' AND DATE '2026-03-26' AND NOT IsCanceled AND NOT IsRescheduled
),
edges AS (
    SELECT ProviderID, AppointmentDate, s AS t FROM visits UNION SELECT ProviderID, AppointmentDate, e FROM visits
),
spans AS (
    SELECT *, lead(t) OVER (PARTITION BY ProviderID, AppointmentDate ORDER BY t) AS u FROM edges
),
counted AS (
    SELECT x.ProviderID, x.AppointmentDate, x.t, x.u, count(v.id) AS n
    FROM spans x LEFT JOIN visits v ON v.ProviderID = x.ProviderID AND v.AppointmentDate = x.AppointmentDate
         AND v.s <= x.t AND v.e > x.t
    GROUP BY ALL
),
days AS (
    SELECT ProviderID, AppointmentDate, count(*) AS appointments FROM visits GROUP BY ALL
)
SELECT ProviderID, AppointmentDate, any_value(appointments) AS appointments,
       CAST(coalesce(sum(u - t) FILTER (WHERE n >= 1), 0) AS DOUBLE) AS busy_minutes,
       CAST(coalesce(sum(u - t) FILTER (WHERE n >= 2), 0) AS DOUBLE) AS double_booked_minutes, max(n) AS peak_visits
FROM counted JOIN days USING (ProviderID, AppointmentDate) GROUP BY ProviderID, AppointmentDate
