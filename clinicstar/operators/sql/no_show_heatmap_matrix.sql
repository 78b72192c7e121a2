WITH cells AS (
    SELECT dayname(AppointmentDate) AS Day,
           CASE WHEN CAST(substr(StartTime, 1, 2) AS INTEGER) < 10 THEN '8-10'
                WHEN CAST(substr(StartTime, 1, 2) AS INTEGER) < 12 THEN '10-12'
                WHEN CAST(substr(StartTime, 1, 2) AS INTEGER) < 14 THEN '12-2'
                WHEN CAST(substr(StartTime, 1, 2) AS INTEGER) < 16 THEN '2-4' ELSE '4-6' END AS Bucket,
           Status = 'NoShow' AS ns
    FROM detail
)
SELECT Day,
       CAST(list_position(['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'], Day) AS INTEGER)
           AS day_position,
       CAST(count(*) FILTER (WHERE ns AND Bucket = '8-10') AS DOUBLE) / nullif(count(*) FILTER (WHERE Bucket = '8-10'), 0) AS b_8_10,
       CAST(count(*) FILTER (WHERE ns AND Bucket = '10-12') AS DOUBLE) / nullif(count(*) FILTER (WHERE Bucket = '10-12'), 0) AS b_10_12,
       CAST(count(*) FILTER (WHERE ns AND Bucket = '12-2') AS DOUBLE) / nullif(count(*) FILTER (WHERE Bucket = '12-2'), 0) AS b_12_2,
       CAST(count(*) FILTER (WHERE ns AND Bucket = '2-4') AS DOUBLE) / nullif(count(*) FILTER (WHERE Bucket = '2-4'), 0) AS b_2_4,
       CAST(count(*) FILTER (WHERE ns AND Bucket = '4-6') AS DOUBLE) / nullif(count(*) FILTER (WHERE Bucket = '4-6'), 0) AS b_4_6
FROM cells GROUP BY Day
