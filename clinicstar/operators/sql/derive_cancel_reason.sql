SELECT AppointmentID, Status,
       CASE WHEN lower(rtrim(Status)) IN ('canceled', 'rescheduled') THEN 'Patient request' END AS CancelReason
FROM current_appt
