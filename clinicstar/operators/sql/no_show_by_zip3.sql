SELECT substr(ZipCode, 1, 3) AS zip3, CAST(count(*) AS BIGINT) AS appointments,
       CAST(count(*) FILTER (WHERE IsNoShow) AS BIGINT) AS no_shows,
       CAST(count(*) FILTER (WHERE IsNoShow) AS DOUBLE) / count(*) AS no_show_rate
FROM detail_flags GROUP BY 1
