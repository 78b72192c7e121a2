SELECT 'vw_AppointmentKPI' AS view_name, CAST(count(*) AS BIGINT) AS row_count FROM kpi
UNION ALL
SELECT 'vw_AppointmentDetail', CAST(count(*) AS BIGINT) FROM detail
