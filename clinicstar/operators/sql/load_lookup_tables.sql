SELECT 'clinics' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM clinics
UNION ALL SELECT 'providers', CAST(count(*) AS BIGINT) FROM providers
UNION ALL SELECT 'appointment_types', CAST(count(*) AS BIGINT) FROM appointment_types
