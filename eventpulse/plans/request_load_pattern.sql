-- Reference SQL (DuckDB) for request_load_pattern: requests per weekday and hour of receipt
WITH r AS (SELECT timezone('UTC', received_at) AS t FROM lookup_requests)
SELECT CAST(isodow(t) AS INTEGER) AS weekday, CAST(hour(t) AS INTEGER) AS hour, count(*) AS requests,
    count(DISTINCT (isoyear(t), week(t))) AS weeks, count(*) / count(DISTINCT (isoyear(t), week(t))) AS per_week
FROM r GROUP BY ALL
