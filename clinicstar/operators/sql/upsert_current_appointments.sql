SELECT * FROM current_appt
