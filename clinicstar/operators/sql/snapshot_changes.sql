WITH snapshots AS (
    SELECT false AS later, * FROM valid_appt WHERE CAST(CreatedAt AS DATE) <= DATE '2026-01-31'
    UNION ALL
    SELECT true, * FROM valid_appt WHERE CAST(CreatedAt AS DATE) <= DATE '2026-02-24'
),
shown AS (
    SELECT * FROM snapshots
    QUALIFY row_number() OVER (PARTITION BY later, AppointmentID ORDER BY CreatedAt DESC) = 1
),
named AS (
    SELECT s.later, s.AppointmentID NOT IN (SELECT AppointmentID FROM shown WHERE NOT later) AS fresh,
           s.AppointmentDate AS "Date", ClinicName, ProviderName, Specialty, ApptTypeName, lower(rtrim(s.Status)) AS outcome
    FROM shown s JOIN clinics USING (ClinicID) JOIN providers USING (ProviderID) JOIN appointment_types USING (ApptTypeID)
    WHERE s.PatientID IN (SELECT PatientID FROM patients)
      AND s.AppointmentDate BETWEEN DATE '2024-08-24' AND DATE '2026-03-02'
),
measures AS (
    SELECT * FROM (VALUES ('ApptCount', NULL), ('CompletedCount', 'completed'), ('NoShowCount', 'noshow'),
                          ('CancelCount', 'canceled')) AS m(measure, wanted)
),
counted AS (
    SELECT "Date", ClinicName, ProviderName, Specialty, ApptTypeName, measure,
           count(*) FILTER (WHERE NOT later) AS before, count(*) FILTER (WHERE later) AS after,
           count(*) FILTER (WHERE later AND fresh) AS by_new
    FROM named JOIN measures ON wanted IS NULL OR wanted = outcome
    GROUP BY ALL
)
SELECT *, after - before - by_new AS by_revised FROM counted WHERE before <> after
