SELECT AppointmentID, CreatedAt, AppointmentDate, BookedDate, CAST(AppointmentDate - 7 AS DATE) AS repaired_booked_date
FROM appointments WHERE BookedDate > AppointmentDate
