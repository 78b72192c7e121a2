WITH cells AS (
    SELECT ClinicName, dayname(AppointmentDate) AS Day,
           CASE WHEN CAST(substr(StartTime, 1, 2) AS INTEGER) < 10 THEN '8-10'
                WHEN CAST(substr(StartTime, 1, 2) AS INTEGER) < 12 THEN '10-12'
                WHEN CAST(substr(StartTime, 1, 2) AS INTEGER) < 14 THEN '12-2'
                WHEN CAST(substr(StartTime, 1, 2) AS INTEGER) < 16 THEN '2-4' ELSE '4-6' END AS Bucket,
           Status = 'NoShow' AS ns
    FROM detail
)
SELECT ClinicName, Day, Bucket, CAST(count(*) AS BIGINT) AS appt_count,
       CAST(count(*) FILTER (WHERE ns) AS BIGINT) AS no_show_count,
       CAST(count(*) FILTER (WHERE ns) AS DOUBLE) / count(*) AS no_show_rate
FROM cells GROUP BY ClinicName, Day, Bucket
