-- Reference SQL (DuckDB) for lookup_miss_report: lookup requests per day of receipt and outcome
WITH req AS (
    SELECT request_id, received_at, country,
        CASE WHEN lower(period) IN ('daily', 'monthly', 'yearly') THEN lower(period) END AS g,
        CASE WHEN (regexp_full_match(coalesce(date, ''), '[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*[+-]?[0-9]+[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') AND TRY_CAST(regexp_replace(coalesce(date, ''), '^[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS INTEGER) IS NOT NULL) THEN CAST(regexp_replace(coalesce(date, ''), '^[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS INTEGER) END AS d
    FROM lookup_requests
), matched AS (
    SELECT r.*, s.events, s.grain IS NOT NULL AS found
    FROM req r LEFT JOIN served_summaries s ON s.grain = r.g AND s.country = r.country AND s.date = r.d
)
SELECT CAST(timezone('UTC', received_at) AS DATE) AS day,
    CASE WHEN g IS NULL THEN 'bad_period' WHEN d IS NULL THEN 'bad_date' WHEN NOT found THEN 'no_row' ELSE 'found' END AS outcome,
    count(*) AS requests
FROM matched GROUP BY ALL
