WITH aged AS (
    SELECT year(AppointmentDate) - year(DOB)
             - CASE WHEN month(AppointmentDate) < month(DOB)
                      OR (month(AppointmentDate) = month(DOB) AND day(AppointmentDate) < day(DOB)) THEN 1 ELSE 0 END
             AS age, Gender, IsNoShow
    FROM detail_flags
)
SELECT CASE WHEN age < 0 THEN '<0' WHEN age < 18 THEN '0-17' WHEN age < 35 THEN '18-34' WHEN age < 50 THEN '35-49'
            WHEN age < 65 THEN '50-64' ELSE '65+' END AS age_band, Gender,
       CAST(count(*) AS BIGINT) AS appointments, CAST(count(*) FILTER (WHERE IsNoShow) AS BIGINT) AS no_shows,
       CAST(count(*) FILTER (WHERE IsNoShow) AS DOUBLE) / count(*) AS no_show_rate
FROM aged GROUP BY 1, 2
