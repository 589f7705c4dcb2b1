-- Reference SQL (DuckDB) for unknown_code_audit: coded values unknown to their dictionaries
SELECT 'ActionGeo_CountryCode' AS column_name, e.ActionGeo_CountryCode AS code, count(*) AS rows FROM news_events e
WHERE NOT regexp_full_match(coalesce(e.ActionGeo_CountryCode, ''), '[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') AND NOT EXISTS (SELECT 1 FROM geo_countries WHERE geo_countries.code = '' || e.ActionGeo_CountryCode) GROUP BY e.ActionGeo_CountryCode
UNION ALL
SELECT 'Actor1Type1Code' AS column_name, e.Actor1Type1Code AS code, count(*) AS rows FROM news_events e
WHERE NOT regexp_full_match(coalesce(e.Actor1Type1Code, ''), '[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') AND NOT EXISTS (SELECT 1 FROM actor_types WHERE actor_types.code = '' || e.Actor1Type1Code) GROUP BY e.Actor1Type1Code
UNION ALL
SELECT 'Actor2Type1Code' AS column_name, e.Actor2Type1Code AS code, count(*) AS rows FROM news_events e
WHERE NOT regexp_full_match(coalesce(e.Actor2Type1Code, ''), '[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') AND NOT EXISTS (SELECT 1 FROM actor_types WHERE actor_types.code = '' || e.Actor2Type1Code) GROUP BY e.Actor2Type1Code
UNION ALL
SELECT 'EventRootCode' AS column_name, e.EventRootCode AS code, count(*) AS rows FROM news_events e
WHERE NOT regexp_full_match(coalesce(e.EventRootCode, ''), '[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') AND NOT EXISTS (SELECT 1 FROM root_actions WHERE root_actions.code = 'C' || e.EventRootCode) GROUP BY e.EventRootCode
UNION ALL
SELECT 'EventCode' AS column_name, e.EventCode AS code, count(*) AS rows FROM news_events e
WHERE NOT regexp_full_match(coalesce(e.EventCode, ''), '[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') AND NOT EXISTS (SELECT 1 FROM cameo_codes WHERE cameo_codes.cameo_code = '' || e.EventCode) GROUP BY e.EventCode
