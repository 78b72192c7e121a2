WITH sessions AS (
    SELECT ProviderID, ScheduleDate + CAST(StartTime AS TIME) AS s, AvailableMins AS mins
    FROM (SELECT * FROM provider_schedules
          QUALIFY row_number() OVER (PARTITION BY ScheduleID ORDER BY CreatedAt DESC) = 1)
    WHERE regexp_full_match(StartTime, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') AND AvailableMins > 0
),
bookings AS (
    SELECT ProviderID, AppointmentDate + CAST(StartTime AS TIME) AS s, DurationMins AS mins
    FROM fact_rows WHERE lower(rtrim(Status)) = 'scheduled' AND DurationMins > 0
),
slots AS (
    SELECT t AS slot FROM range(TIMESTAMP '2026-02-25', TIMESTAMP '2026-03-27', INTERVAL 30 MINUTE) AS r(t)
),
changes AS (
    SELECT ProviderID, slot, 1 AS places FROM sessions JOIN slots
        ON CAST(slot AS DATE) = CAST(s AS DATE) AND s <= slot AND s + to_minutes(mins) >= slot + INTERVAL 30 MINUTE
    UNION ALL
    SELECT ProviderID, slot, -1 FROM bookings JOIN slots
        ON CAST(slot AS DATE) = CAST(s AS DATE) AND s < slot + INTERVAL 30 MINUTE AND s + to_minutes(mins) > slot
),
free AS (
    SELECT ProviderID, slot, sum(places) AS places FROM changes GROUP BY ALL HAVING sum(places) > 0
),
single AS (
    SELECT ProviderID, slot, row_number() OVER (PARTITION BY ProviderID ORDER BY slot) AS place
    FROM (SELECT ProviderID, slot, unnest(range(CAST(places AS BIGINT))) FROM free)
)
SELECT p.ProviderID, any_value(ProviderName) AS ProviderName, count(place) AS open_places,
       min(slot) AS first_open, min(slot) FILTER (WHERE place = 3) AS third_open,
       date_diff('day', DATE '2026-02-24', CAST(min(slot) FILTER (WHERE place = 3) AS DATE)) AS days_to_third
FROM providers p LEFT JOIN single USING (ProviderID)
WHERE ActiveFlag GROUP BY p.ProviderID
