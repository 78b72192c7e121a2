SELECT 'clinics' AS table_name, r.rule, CAST(r.violations AS BIGINT) AS violations
FROM (SELECT unnest([
    {'rule': 'not_null:ClinicID', 'violations': count(*) FILTER (WHERE ClinicID IS NULL)},
    {'rule': 'not_null:ClinicName', 'violations': count(*) FILTER (WHERE ClinicName IS NULL)},
    {'rule': 'not_null:City', 'violations': count(*) FILTER (WHERE City IS NULL)},
    {'rule': 'not_null:StateCode', 'violations': count(*) FILTER (WHERE StateCode IS NULL)},
    {'rule': 'not_null:CreatedAt', 'violations': count(*) FILTER (WHERE CreatedAt IS NULL)},
    {'rule': 'max_length:ClinicName', 'violations': count(*) FILTER (WHERE length(ClinicName) > 100)},
    {'rule': 'max_length:City', 'violations': count(*) FILTER (WHERE length(City) > 50)},
    {'rule': 'exact_length:StateCode', 'violations': count(*) FILTER (WHERE length(StateCode) <> 2)}
]) AS r FROM clinics)
UNION ALL
SELECT 'appointment_types', r.rule, CAST(r.violations AS BIGINT)
FROM (SELECT unnest([
    {'rule': 'not_null:ApptTypeID', 'violations': count(*) FILTER (WHERE ApptTypeID IS NULL)},
    {'rule': 'not_null:ApptTypeName', 'violations': count(*) FILTER (WHERE ApptTypeName IS NULL)},
    {'rule': 'not_null:DefaultDurationMins', 'violations': count(*) FILTER (WHERE DefaultDurationMins IS NULL)},
    {'rule': 'not_null:CreatedAt', 'violations': count(*) FILTER (WHERE CreatedAt IS NULL)},
    {'rule': 'max_length:ApptTypeName', 'violations': count(*) FILTER (WHERE length(ApptTypeName) > 50)}
]) AS r FROM appointment_types)
UNION ALL
SELECT 'providers', r.rule, CAST(r.violations AS BIGINT)
FROM (SELECT unnest([
    {'rule': 'not_null:ProviderID', 'violations': count(*) FILTER (WHERE ProviderID IS NULL)},
    {'rule': 'not_null:ProviderName', 'violations': count(*) FILTER (WHERE ProviderName IS NULL)},
    {'rule': 'not_null:Specialty', 'violations': count(*) FILTER (WHERE Specialty IS NULL)},
    {'rule': 'not_null:ActiveFlag', 'violations': count(*) FILTER (WHERE ActiveFlag IS NULL)},
    {'rule': 'not_null:CreatedAt', 'violations': count(*) FILTER (WHERE CreatedAt IS NULL)},
    {'rule': 'max_length:ProviderName', 'violations': count(*) FILTER (WHERE length(ProviderName) > 100)},
    {'rule': 'max_length:Specialty', 'violations': count(*) FILTER (WHERE length(Specialty) > 50)}
]) AS r FROM providers)
UNION ALL
SELECT 'patients', r.rule, CAST(r.violations AS BIGINT)
FROM (SELECT unnest([
    {'rule': 'not_null:PatientID', 'violations': count(*) FILTER (WHERE PatientID IS NULL)},
    {'rule': 'not_null:MRN', 'violations': count(*) FILTER (WHERE MRN IS NULL)},
    {'rule': 'not_null:DOB', 'violations': count(*) FILTER (WHERE DOB IS NULL)},
    {'rule': 'not_null:Gender', 'violations': count(*) FILTER (WHERE Gender IS NULL)},
    {'rule': 'not_null:CreatedAt', 'violations': count(*) FILTER (WHERE CreatedAt IS NULL)},
    {'rule': 'max_length:MRN', 'violations': count(*) FILTER (WHERE length(MRN) > 20)},
    {'rule': 'max_length:Gender', 'violations': count(*) FILTER (WHERE length(Gender) > 10)},
    {'rule': 'max_length:ZipCode', 'violations': count(*) FILTER (WHERE length(ZipCode) > 10)}
]) AS r FROM patients)
UNION ALL
SELECT 'appointments', r.rule, CAST(r.violations AS BIGINT)
FROM (SELECT unnest([
    {'rule': 'not_null:AppointmentID', 'violations': count(*) FILTER (WHERE AppointmentID IS NULL)},
    {'rule': 'not_null:PatientID', 'violations': count(*) FILTER (WHERE PatientID IS NULL)},
    {'rule': 'not_null:ProviderID', 'violations': count(*) FILTER (WHERE ProviderID IS NULL)},
    {'rule': 'not_null:ClinicID', 'violations': count(*) FILTER (WHERE ClinicID IS NULL)},
    {'rule': 'not_null:ApptTypeID', 'violations': count(*) FILTER (WHERE ApptTypeID IS NULL)},
    {'rule': 'not_null:BookedDate', 'violations': count(*) FILTER (WHERE BookedDate IS NULL)},
    {'rule': 'not_null:AppointmentDate', 'violations': count(*) FILTER (WHERE AppointmentDate IS NULL)},
    {'rule': 'not_null:StartTime', 'violations': count(*) FILTER (WHERE StartTime IS NULL)},
    {'rule': 'not_null:DurationMins', 'violations': count(*) FILTER (WHERE DurationMins IS NULL)},
    {'rule': 'not_null:Status', 'violations': count(*) FILTER (WHERE Status IS NULL)},
    {'rule': 'not_null:CreatedAt', 'violations': count(*) FILTER (WHERE CreatedAt IS NULL)},
    {'rule': 'time_format:StartTime', 'violations': count(*) FILTER (
        WHERE NOT regexp_full_match(StartTime, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'))},
    {'rule': 'max_length:Status', 'violations': count(*) FILTER (WHERE length(Status) > 20)},
    {'rule': 'max_length:CancelReason', 'violations': count(*) FILTER (WHERE length(CancelReason) > 100)}
]) AS r FROM appointments)
