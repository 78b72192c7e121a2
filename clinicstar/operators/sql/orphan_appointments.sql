SELECT * FROM (
    SELECT AppointmentID, PatientID, ProviderID, ClinicID, ApptTypeID,
           PatientID NOT IN (SELECT PatientID FROM patients) AS missing_patient,
           ProviderID NOT IN (SELECT ProviderID FROM providers) AS missing_provider,
           ClinicID NOT IN (SELECT ClinicID FROM clinics) AS missing_clinic,
           ApptTypeID NOT IN (SELECT ApptTypeID FROM appointment_types) AS missing_type
    FROM current_appt
) WHERE missing_patient OR missing_provider OR missing_clinic OR missing_type
