WITH m AS (SELECT ClinicName, ApptTypeName, count(*) AS n FROM cal_fact GROUP BY ALL)
SELECT ClinicName, ApptTypeName, CAST(n AS BIGINT) AS appointments,
       CAST(sum(n) OVER (PARTITION BY ClinicName) AS BIGINT) AS clinic_total,
       CAST(n AS DOUBLE) / sum(n) OVER (PARTITION BY ClinicName) AS share
FROM m
