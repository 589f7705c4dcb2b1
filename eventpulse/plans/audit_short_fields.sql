-- Reference SQL (DuckDB) for audit_short_fields: values shorter than their fixed width, per column
SELECT 'SQLDATE' AS column_name, 8 AS min_length, count(*) AS rows, count(*) FILTER (WHERE length(coalesce(SQLDATE, '')) < 8) AS short_rows FROM news_events
UNION ALL
SELECT 'DATEADDED' AS column_name, 8 AS min_length, count(*) AS rows, count(*) FILTER (WHERE length(coalesce(DATEADDED, '')) < 8) AS short_rows FROM news_events
UNION ALL
SELECT 'MonthYear' AS column_name, 6 AS min_length, count(*) AS rows, count(*) FILTER (WHERE length(coalesce(MonthYear, '')) < 6) AS short_rows FROM news_events
UNION ALL
SELECT 'Year' AS column_name, 4 AS min_length, count(*) AS rows, count(*) FILTER (WHERE length(coalesce(Year, '')) < 4) AS short_rows FROM news_events
UNION ALL
SELECT 'EventRootCode' AS column_name, 2 AS min_length, count(*) AS rows, count(*) FILTER (WHERE length(coalesce(EventRootCode, '')) < 2) AS short_rows FROM news_events
UNION ALL
SELECT 'ActionGeo_CountryCode' AS column_name, 2 AS min_length, count(*) AS rows, count(*) FILTER (WHERE length(coalesce(ActionGeo_CountryCode, '')) < 2) AS short_rows FROM news_events
