-- Reference SQL (DuckDB) for goldstein_code_mismatch: reported stability scores that differ from the nominal score
SELECT e.EventCode AS event_code, s.goldstein AS nominal, count(*) AS checked,
    count(*) FILTER (WHERE NOT coalesce(TRY_CAST(regexp_replace(coalesce(e.GoldsteinScale, ''), '^[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DECIMAL(38,18)) = s.goldstein, false)) AS mismatched
FROM news_events e JOIN cameo_scores s ON s.cameo_code = e.EventCode
WHERE regexp_full_match(coalesce(e.GoldsteinScale, ''), '[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') AND isfinite(TRY_CAST(regexp_replace(coalesce(e.GoldsteinScale, ''), '^[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE))
GROUP BY ALL
