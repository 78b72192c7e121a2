SELECT 'raw' AS layer, 'clinics' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM clinics
UNION ALL SELECT 'raw', 'providers', CAST(count(*) AS BIGINT) FROM providers
UNION ALL SELECT 'raw', 'appointment_types', CAST(count(*) AS BIGINT) FROM appointment_types
UNION ALL SELECT 'raw', 'patients', CAST(count(*) AS BIGINT) FROM patients
UNION ALL SELECT 'raw', 'appointments', CAST(count(*) AS BIGINT) FROM valid_appt
UNION ALL SELECT 'stg', 'clinics', CAST(count(*) AS BIGINT) FROM clinics
UNION ALL SELECT 'stg', 'providers', CAST(count(*) AS BIGINT) FROM providers
UNION ALL SELECT 'stg', 'appointment_types', CAST(count(*) AS BIGINT) FROM appointment_types
UNION ALL SELECT 'stg', 'patients', CAST(count(*) AS BIGINT) FROM patients
UNION ALL SELECT 'stg', 'appointments', CAST(count(*) AS BIGINT) FROM valid_appt
UNION ALL SELECT 'dm', 'DimDate', CAST(DATE '2026-03-26' - DATE '2024-08-24' + 1 AS BIGINT)
UNION ALL SELECT 'dm', 'DimClinic', CAST(count(*) AS BIGINT) FROM clinics
UNION ALL SELECT 'dm', 'DimProvider', CAST(count(*) AS BIGINT) FROM providers
UNION ALL SELECT 'dm', 'DimApptType', CAST(count(*) AS BIGINT) FROM appointment_types
UNION ALL SELECT 'dm', 'DimPatient', CAST(count(DISTINCT PatientID) AS BIGINT) FROM patients
UNION ALL SELECT 'dm', 'FactAppointment', CAST(count(*) AS BIGINT) FROM fact_rows
UNION ALL SELECT 'dm', 'vw_AppointmentKPI', CAST(count(*) AS BIGINT) FROM kpi
UNION ALL SELECT 'dm', 'vw_AppointmentDetail', CAST(count(*) AS BIGINT) FROM detail
