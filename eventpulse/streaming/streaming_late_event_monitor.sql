-- Reference SQL (DuckDB) for streaming_late_event_monitor: publication lag over sliding seven-day windows
WITH counted AS (
    SELECT CAST(strptime(SQLDATE, '%Y%m%d') AS DATE) AS event_day, CAST(strptime(DATEADDED, '%Y%m%d') AS DATE) AS added
    FROM news_events WHERE (regexp_full_match(coalesce(SQLDATE, ''), '[0-9]{8}') AND try_strptime(SQLDATE, '%Y%m%d') IS NOT NULL) AND (regexp_full_match(coalesce(DATEADDED, ''), '[0-9]{8}') AND try_strptime(DATEADDED, '%Y%m%d') IS NOT NULL)
), w AS (
    SELECT added - CAST(k AS INTEGER) AS window_start, added - event_day AS lag
    FROM counted, range(0, 7) t(k)
)
SELECT window_start, window_start + 7 AS window_end, count(*) AS rows,
    count(*) FILTER (WHERE lag > 30) AS late_rows, avg(lag) AS avg_lag
FROM w GROUP BY window_start
