WITH banded AS (
    SELECT ApptTypeName,
           CASE WHEN WaitDays < 0 THEN '<0' WHEN WaitDays = 0 THEN '0' WHEN WaitDays <= 7 THEN '1-7'
                WHEN WaitDays <= 14 THEN '8-14' WHEN WaitDays <= 30 THEN '15-30' WHEN WaitDays <= 90 THEN '31-90'
                ELSE '91+' END AS wait_band, IsNoShow
    FROM detail_flags
)
SELECT ApptTypeName, wait_band,
       CAST(list_position(['<0','0','1-7','8-14','15-30','31-90','91+'], wait_band) AS INTEGER) AS band_position,
       CAST(count(*) AS BIGINT) AS appointments, CAST(count(*) FILTER (WHERE IsNoShow) AS BIGINT) AS no_shows,
       CAST(count(*) FILTER (WHERE IsNoShow) AS DOUBLE) / count(*) AS no_show_rate
FROM banded GROUP BY ApptTypeName, wait_band
