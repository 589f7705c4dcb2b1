-- Reference SQL (DuckDB) for late_event_audit: late events per publication day
WITH counted AS (
    SELECT CAST(strptime(SQLDATE, '%Y%m%d') AS DATE) AS event_day, CAST(strptime(DATEADDED, '%Y%m%d') AS DATE) AS added
    FROM news_events WHERE (regexp_full_match(coalesce(SQLDATE, ''), '[0-9]{8}') AND try_strptime(SQLDATE, '%Y%m%d') IS NOT NULL) AND (regexp_full_match(coalesce(DATEADDED, ''), '[0-9]{8}') AND try_strptime(DATEADDED, '%Y%m%d') IS NOT NULL)
)
SELECT added, count(*) AS rows, count(*) FILTER (WHERE added - event_day > 30) AS late_rows,
    CAST(max(added - event_day) AS INTEGER) AS max_lag_days, min(event_day) AS oldest_event
FROM counted GROUP BY added
