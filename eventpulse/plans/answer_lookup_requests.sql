-- Reference SQL (DuckDB) for answer_lookup_requests: each lookup request answered from the store
WITH req AS (
    SELECT request_id, received_at, country,
        CASE WHEN lower(period) IN ('daily', 'monthly', 'yearly') THEN lower(period) END AS g,
        CASE WHEN (regexp_full_match(coalesce(date, ''), '[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*[+-]?[0-9]+[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') AND TRY_CAST(regexp_replace(coalesce(date, ''), '^[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS INTEGER) IS NOT NULL) THEN CAST(regexp_replace(coalesce(date, ''), '^[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS INTEGER) END AS d
    FROM lookup_requests
), matched AS (
    SELECT r.*, s.events, s.grain IS NOT NULL AS found
    FROM req r LEFT JOIN served_summaries s ON s.grain = r.g AND s.country = r.country AND s.date = r.d
), ent AS (
    SELECT request_id, found,
        CASE WHEN found THEN list_filter(map_entries(events), lambda x: x.key <> 'event_count') END AS cats
    FROM matched
), flat AS (
    SELECT request_id, found, unnest(cats) AS e FROM ent WHERE len(cats) > 0
    UNION ALL
    SELECT request_id, found, NULL AS e FROM ent WHERE cats IS NULL OR len(cats) = 0
)
SELECT request_id, CASE WHEN found THEN 'found' ELSE 'missing' END AS status,
    e.key AS category, e.value['Mentions'] AS mentions, e.value['avg_score'] AS avg_score,
    e.value['avg_tone'] AS avg_tone,
    CASE WHEN e.key IS NULL THEN NULL WHEN e.value['avg_score'] < 0 THEN 'danger'
         WHEN e.value['avg_score'] > 0 THEN 'success' ELSE 'info' END AS stability
FROM flat
