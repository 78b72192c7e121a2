WITH coarse AS (
    SELECT d.*, f.PatientID, CAST(year(d.DOB) // 10 * 10 AS INTEGER) AS Decade, left(d.ZipCode, 3) AS Zip
    FROM detail d JOIN fact_rows f ON f.AppointmentID = d.AppointmentID
),
shared AS (
    SELECT Gender AS g, Decade AS d, Zip AS z FROM coarse GROUP BY ALL HAVING count(DISTINCT PatientID) >= 11
)
SELECT AppointmentDate, BookedDate, WaitDays, StartTime, DurationMins, Status, ClinicName, City, StateCode,
       ProviderName, Specialty, ApptTypeName, s.g AS Gender, s.d AS BirthDecade, s.z AS Zip3
FROM coarse c LEFT JOIN shared s
  ON c.Gender = s.g AND c.Decade = s.d AND c.Zip IS NOT DISTINCT FROM s.z
