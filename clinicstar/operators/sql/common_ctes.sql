-- Shared definitions for the SQL statements of the queries in this folder,
-- written for DuckDB over the five source tables registered as views.
-- Reporting date 2026-02-24: the calendar runs 2024-08-24 to 2026-03-26.
WITH
valid_appt AS (
    SELECT * FROM appointments
    WHERE AppointmentID IS NOT NULL AND PatientID IS NOT NULL AND ProviderID IS NOT NULL
      AND ClinicID IS NOT NULL AND ApptTypeID IS NOT NULL AND BookedDate IS NOT NULL
      AND AppointmentDate IS NOT NULL AND StartTime IS NOT NULL AND DurationMins IS NOT NULL
      AND Status IS NOT NULL AND CreatedAt IS NOT NULL
      AND regexp_full_match(StartTime, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
      AND length(Status) <= 20
      AND (CancelReason IS NULL OR length(CancelReason) <= 100)
),
current_appt AS (
    SELECT AppointmentID, PatientID, ProviderID, ClinicID, ApptTypeID,
           CASE WHEN BookedDate > AppointmentDate THEN CAST(AppointmentDate - 7 AS DATE)
                ELSE BookedDate END AS BookedDate,
           AppointmentDate, StartTime, DurationMins, Status, CancelReason, CreatedAt
    FROM valid_appt
    QUALIFY row_number() OVER (PARTITION BY AppointmentID ORDER BY CreatedAt DESC) = 1
),
fact_rows AS (
    SELECT a.*,
           CAST(date_diff('day', a.BookedDate, a.AppointmentDate) AS INTEGER) AS WaitDays,
           lower(rtrim(a.Status)) = 'completed' AS IsCompleted,
           lower(rtrim(a.Status)) = 'noshow' AS IsNoShow,
           lower(rtrim(a.Status)) = 'canceled' AS IsCanceled,
           lower(rtrim(a.Status)) = 'rescheduled' AS IsRescheduled
    FROM current_appt a
    WHERE a.PatientID IN (SELECT PatientID FROM patients)
      AND a.ProviderID IN (SELECT ProviderID FROM providers)
      AND a.ClinicID IN (SELECT ClinicID FROM clinics)
      AND a.ApptTypeID IN (SELECT ApptTypeID FROM appointment_types)
),
cal_fact AS (
    SELECT f.*, c.ClinicName, p.ProviderName, p.Specialty, p.ActiveFlag, t.ApptTypeName
    FROM fact_rows f
    JOIN clinics c ON c.ClinicID = f.ClinicID
    JOIN providers p ON p.ProviderID = f.ProviderID
    JOIN appointment_types t ON t.ApptTypeID = f.ApptTypeID
    WHERE f.AppointmentDate BETWEEN DATE '2024-08-24' AND DATE '2026-03-26'
),
kpi_sums AS (
    SELECT AppointmentDate AS "Date", ClinicName, ProviderName, Specialty, ApptTypeName,
           count(*) AS n, count(*) FILTER (WHERE IsCompleted) AS c, count(*) FILTER (WHERE IsNoShow) AS ns,
           count(*) FILTER (WHERE IsCanceled) AS cx, sum(WaitDays) AS w
    FROM cal_fact
    GROUP BY ALL
),
kpi AS (
    SELECT "Date", CAST(year("Date") AS INTEGER) AS "Year", CAST(month("Date") AS INTEGER) AS "Month",
           monthname("Date") AS MonthName, CAST(quarter("Date") AS INTEGER) AS "Quarter",
           ClinicName, ProviderName, Specialty, ApptTypeName,
           CAST(n AS BIGINT) AS ApptCount, CAST(c AS BIGINT) AS CompletedCount,
           CAST(ns AS BIGINT) AS NoShowCount, CAST(cx AS BIGINT) AS CancelCount,
           CAST(CAST((20000 * ns + n) // (2 * n) AS DECIMAL(38, 0)) / 100 AS DECIMAL(5, 2)) AS NoShowRatePct,
           CAST(CAST((20000 * cx + n) // (2 * n) AS DECIMAL(38, 0)) / 100 AS DECIMAL(5, 2)) AS CancelRatePct,
           CAST(CAST((20000 * c + n) // (2 * n) AS DECIMAL(38, 0)) / 100 AS DECIMAL(5, 2)) AS UtilizationPct,
           CAST(CAST(sign(w) * ((200 * abs(w) + n) // (2 * n)) AS DECIMAL(38, 0)) / 100 AS DECIMAL(10, 2))
               AS AvgWaitDays
    FROM kpi_sums
),
distinct_patients AS (
    SELECT DISTINCT PatientID, MRN, DOB, Gender, ZipCode FROM patients
),
detail_flags AS (
    SELECT f.AppointmentID, f.AppointmentDate, f.BookedDate, f.WaitDays, f.StartTime, f.DurationMins,
           f.Status, c.ClinicName, c.City, c.StateCode, p.ProviderName, p.Specialty, t.ApptTypeName,
           dp.Gender, dp.ZipCode, dp.DOB, f.IsNoShow
    FROM fact_rows f
    JOIN clinics c ON c.ClinicID = f.ClinicID
    JOIN providers p ON p.ProviderID = f.ProviderID
    JOIN appointment_types t ON t.ApptTypeID = f.ApptTypeID
    JOIN distinct_patients dp ON dp.PatientID = f.PatientID
    WHERE f.AppointmentDate BETWEEN DATE '2024-08-24' AND DATE '2026-03-26'
      AND f.BookedDate BETWEEN DATE '2024-08-24' AND DATE '2026-03-26'
),
detail AS (
    SELECT * EXCLUDE (IsNoShow) FROM detail_flags
)
