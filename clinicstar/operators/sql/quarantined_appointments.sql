SELECT * FROM (
    SELECT *, CASE
        WHEN AppointmentID IS NULL THEN 'not_null:AppointmentID' WHEN PatientID IS NULL THEN 'not_null:PatientID'
        WHEN ProviderID IS NULL THEN 'not_null:ProviderID' WHEN ClinicID IS NULL THEN 'not_null:ClinicID'
        WHEN ApptTypeID IS NULL THEN 'not_null:ApptTypeID' WHEN BookedDate IS NULL THEN 'not_null:BookedDate'
        WHEN AppointmentDate IS NULL THEN 'not_null:AppointmentDate' WHEN StartTime IS NULL THEN 'not_null:StartTime'
        WHEN DurationMins IS NULL THEN 'not_null:DurationMins' WHEN Status IS NULL THEN 'not_null:Status'
        WHEN CreatedAt IS NULL THEN 'not_null:CreatedAt'
        WHEN NOT regexp_full_match(StartTime, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN 'time_format:StartTime'
        WHEN length(Status) > 20 THEN 'max_length:Status'
        WHEN length(CancelReason) > 100 THEN 'max_length:CancelReason' END AS rule
    FROM appointments
) WHERE rule IS NOT NULL
