WITH cells AS (
    SELECT dayname(AppointmentDate) AS Day,
           CASE WHEN CAST(substr(StartTime, 1, 2) AS INTEGER) < 10 THEN '8-10'
                WHEN CAST(substr(StartTime, 1, 2) AS INTEGER) < 12 THEN '10-12'
                WHEN CAST(substr(StartTime, 1, 2) AS INTEGER) < 14 THEN '12-2'
                WHEN CAST(substr(StartTime, 1, 2) AS INTEGER) < 16 THEN '2-4' ELSE '4-6' END AS Bucket
    FROM detail
), counts AS (
    SELECT Day, Bucket, CAST(count(*) AS BIGINT) AS appt_count FROM cells GROUP BY Day, Bucket
)
SELECT Day, Bucket, appt_count, CAST(sum(appt_count) OVER (PARTITION BY Day) AS BIGINT) AS day_total,
       CAST(appt_count AS DOUBLE) / sum(appt_count) OVER (PARTITION BY Day) AS cell_share
FROM counts
