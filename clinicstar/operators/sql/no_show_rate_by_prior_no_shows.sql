WITH counted AS (
    SELECT IsNoShow,
           coalesce(sum(CAST(IsNoShow AS BIGINT)) OVER (
               PARTITION BY PatientID ORDER BY AppointmentDate, AppointmentID
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS prior
    FROM fact_rows
), banded AS (
    SELECT CASE WHEN prior >= 3 THEN '3+' ELSE CAST(prior AS VARCHAR) END AS prior_no_show_band, IsNoShow
    FROM counted
)
SELECT prior_no_show_band,
       CAST(list_position(['0','1','2','3+'], prior_no_show_band) AS INTEGER) AS band_position,
       CAST(count(*) AS BIGINT) AS appointments, CAST(count(*) FILTER (WHERE IsNoShow) AS BIGINT) AS no_shows,
       CAST(count(*) FILTER (WHERE IsNoShow) AS DOUBLE) / count(*) AS no_show_rate
FROM banded GROUP BY prior_no_show_band
