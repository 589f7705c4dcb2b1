-- Reference SQL (DuckDB) for actor_attribute_rollup: events and articles per month by actor 1's country and religion
WITH codes AS (SELECT kind, code, min(label) AS label FROM actor_code_tables GROUP BY kind, code)
SELECT e.MonthYear AS month, c.label AS a1_country, r.label AS a1_religion1, count(*) AS events,
    coalesce(sum(CASE WHEN (regexp_full_match(coalesce(e.NumArticles, ''), '[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*[+-]?[0-9]+[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') AND TRY_CAST(regexp_replace(coalesce(e.NumArticles, ''), '^[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS BIGINT) IS NOT NULL) THEN CAST(regexp_replace(coalesce(e.NumArticles, ''), '^[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS BIGINT) END), 0)::BIGINT AS articles
FROM news_events e
LEFT JOIN codes c ON c.kind = 'country' AND c.code = e.Actor1CountryCode
LEFT JOIN codes r ON r.kind = 'religion' AND r.code = e.Actor1Religion1Code
GROUP BY ALL
