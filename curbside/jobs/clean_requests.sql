-- The clean request table, stated in DuckDB SQL: per request the record
-- received last (ties: raw status, pickup, request text, drop text, driver,
-- NULLs last), labels normalised, day-first timestamps parsed, time features.
WITH kept AS (
    SELECT *
    FROM ride_requests
    QUALIFY row_number() OVER (
        PARTITION BY request_id
        ORDER BY received_at DESC,
                 status ASC NULLS LAST,
                 pickup_point ASC NULLS LAST,
                 request_timestamp ASC NULLS LAST,
                 drop_timestamp ASC NULLS LAST,
                 driver_id ASC NULLS LAST
    ) = 1
),
parsed AS (
    SELECT
        request_id,
        CASE lower(trim(pickup_point)) WHEN 'airport' THEN 'Airport' WHEN 'city' THEN 'City' END AS pickup_point,
        driver_id,
        CASE lower(trim(status))
            WHEN 'trip completed' THEN 'Trip Completed'
            WHEN 'cancelled' THEN 'Cancelled'
            WHEN 'no cars available' THEN 'No Cars Available'
        END AS status,
        regexp_extract(trim(request_timestamp), '^(\d{1,2})[/-](\d{1,2})[/-](\d{4}) (\d{1,2}):(\d{2})(:(\d{2}))?$', ['d', 'm', 'y', 'h', 'mi', 'x', 's']) AS rq,
        regexp_extract(trim(drop_timestamp), '^(\d{1,2})[/-](\d{1,2})[/-](\d{4}) (\d{1,2}):(\d{2})(:(\d{2}))?$', ['d', 'm', 'y', 'h', 'mi', 'x', 's']) AS dp
    FROM kept
),
stamped AS (
    SELECT
        request_id, pickup_point, driver_id, status,
        CASE WHEN rq.y <> '' AND TRY_CAST(rq.h AS INT) < 24 AND TRY_CAST(rq.mi AS INT) < 60 AND coalesce(TRY_CAST(nullif(rq.s, '') AS INT), 0) < 60
             THEN CAST(try_strptime(rq.y || '-' || rq.m || '-' || rq.d || ' ' || rq.h || ':' || rq.mi || ':' || coalesce(nullif(rq.s, ''), '00'), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP)
        END AS request_ts,
        CASE WHEN dp.y <> '' AND TRY_CAST(dp.h AS INT) < 24 AND TRY_CAST(dp.mi AS INT) < 60 AND coalesce(TRY_CAST(nullif(dp.s, '') AS INT), 0) < 60
             THEN CAST(try_strptime(dp.y || '-' || dp.m || '-' || dp.d || ' ' || dp.h || ':' || dp.mi || ':' || coalesce(nullif(dp.s, ''), '00'), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP)
        END AS drop_ts
    FROM parsed
)
SELECT
    request_id, pickup_point, driver_id, status, request_ts, drop_ts,
    strftime(request_ts, '%d') AS req_day_of_month,
    strftime(request_ts, '%H:%M:%S') AS req_time,
    strftime(request_ts, '%H') AS req_hour,
    dayname(request_ts) AS req_weekday,
    CASE WHEN request_ts IS NOT NULL THEN
        ['12 AM - 03 AM', '03 AM - 06 AM', '06 AM - 09 AM', '09 AM - 12 PM',
         '12 PM - 03 PM', '03 PM - 06 PM', '06 PM - 09 PM', '09 PM - 12 AM'][hour(request_ts) // 3 + 1]
    END AS req_slot
FROM stamped
