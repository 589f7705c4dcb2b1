-- Reference SQL (DuckDB) for date_column_consistency: events whose day, month and year columns agree, per stored year
SELECT Year AS year, count(*) AS rows,
    count(*) FILTER (WHERE regexp_full_match(coalesce(SQLDATE, ''), '[0-9]{8}') AND MonthYear = substr(SQLDATE, 1, 6) AND Year = substr(SQLDATE, 1, 4)) AS consistent_rows
FROM news_events GROUP BY Year
