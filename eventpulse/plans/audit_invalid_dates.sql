-- Reference SQL (DuckDB) for audit_invalid_dates: date values that are not real dates, per column
SELECT 'SQLDATE' AS column_name, 'yyyyMMdd' AS format, count(*) AS rows, count(*) FILTER (WHERE NOT (regexp_full_match(coalesce(SQLDATE, ''), '[0-9]{8}') AND try_strptime(SQLDATE, '%Y%m%d') IS NOT NULL)) AS invalid_rows FROM news_events
UNION ALL
SELECT 'DATEADDED' AS column_name, 'yyyyMMdd' AS format, count(*) AS rows, count(*) FILTER (WHERE NOT (regexp_full_match(coalesce(DATEADDED, ''), '[0-9]{8}') AND try_strptime(DATEADDED, '%Y%m%d') IS NOT NULL)) AS invalid_rows FROM news_events
UNION ALL
SELECT 'MonthYear' AS column_name, 'yyyyMM' AS format, count(*) AS rows, count(*) FILTER (WHERE NOT (regexp_full_match(coalesce(MonthYear, ''), '[0-9]{6}') AND try_strptime(MonthYear, '%Y%m') IS NOT NULL)) AS invalid_rows FROM news_events
UNION ALL
SELECT 'Year' AS column_name, 'yyyy' AS format, count(*) AS rows, count(*) FILTER (WHERE NOT (regexp_full_match(coalesce(Year, ''), '[0-9]{4}') AND try_strptime(Year, '%Y') IS NOT NULL)) AS invalid_rows FROM news_events
