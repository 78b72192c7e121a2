SELECT AppointmentID, PatientID, ProviderID, ClinicID, ApptTypeID,
       CASE WHEN BookedDate > AppointmentDate THEN CAST(AppointmentDate - 7 AS DATE) ELSE BookedDate END AS BookedDate,
       AppointmentDate, StartTime, DurationMins, Status, CancelReason, CreatedAt
FROM valid_appt
