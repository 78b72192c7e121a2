WITH sessions AS (
    SELECT DISTINCT ON (ScheduleID) ProviderID, ScheduleDate, AvailableMins
    FROM provider_schedules ORDER BY ScheduleID, CreatedAt DESC
),
minutes AS (
    SELECT ProviderID, AppointmentDate AS d, DurationMins AS b, CASE WHEN IsCompleted THEN DurationMins ELSE 0 END AS c, 0 AS a
    FROM fact_rows
    UNION ALL
    SELECT ProviderID, ScheduleDate, 0, 0, AvailableMins FROM sessions
),
weeks AS (
    SELECT ProviderID, CAST(date_trunc('week', d) AS DATE) AS week_start, sum(b) AS b, sum(c) AS c, sum(a) AS a
    FROM minutes WHERE d BETWEEN DATE '2024-08-24' AND DATE '2026-03-26' GROUP BY 1, 2
)
SELECT w.ProviderID, w.week_start, p.ProviderName, CAST(b AS BIGINT) AS booked_minutes, CAST(c AS BIGINT) AS completed_minutes,
       CAST(a AS BIGINT) AS available_minutes, CASE WHEN a > 0 THEN CAST(b AS DOUBLE) / a END AS booked_rate,
       CASE WHEN a > 0 THEN CAST(c AS DOUBLE) / a END AS utilization_rate
FROM weeks w JOIN providers p USING (ProviderID)
