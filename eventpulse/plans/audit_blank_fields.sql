-- Reference SQL (DuckDB) for audit_blank_fields: every event row with the chosen columns that are blank
SELECT GLOBALEVENTID AS event_id, len(b) > 0 AS any_blank, b AS blank_columns FROM (
    SELECT GLOBALEVENTID, list_filter([CASE WHEN regexp_full_match(coalesce(ActionGeo_CountryCode, ''), '[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') THEN 'ActionGeo_CountryCode' END, CASE WHEN regexp_full_match(coalesce(SQLDATE, ''), '[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') THEN 'SQLDATE' END, CASE WHEN regexp_full_match(coalesce(Actor1Type1Code, ''), '[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') THEN 'Actor1Type1Code' END, CASE WHEN regexp_full_match(coalesce(EventRootCode, ''), '[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') THEN 'EventRootCode' END, CASE WHEN regexp_full_match(coalesce(NumArticles, ''), '[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') THEN 'NumArticles' END, CASE WHEN regexp_full_match(coalesce(GoldsteinScale, ''), '[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') THEN 'GoldsteinScale' END, CASE WHEN regexp_full_match(coalesce(AvgTone, ''), '[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') THEN 'AvgTone' END], lambda x: x IS NOT NULL) AS b FROM news_events)
