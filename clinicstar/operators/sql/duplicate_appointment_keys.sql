WITH d AS (SELECT DISTINCT * FROM appointments)
SELECT a.AppointmentID, CAST(a.row_count AS BIGINT) AS row_count, CAST(b.distinct_rows AS BIGINT) AS distinct_rows,
       CAST(b.versions AS BIGINT) AS versions
FROM (SELECT AppointmentID, count(*) AS row_count FROM appointments GROUP BY 1 HAVING count(*) > 1) a
JOIN (SELECT AppointmentID, count(*) AS distinct_rows, count(DISTINCT CreatedAt) AS versions FROM d GROUP BY 1) b
  USING (AppointmentID)
