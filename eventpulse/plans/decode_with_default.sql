-- Reference SQL (DuckDB) for decode_with_default: every event with country and actor decoded leniently
SELECT e.GLOBALEVENTID AS event_id, coalesce(g.label, '') AS country, coalesce(t.label, '') AS actor,
    e.SQLDATE, e.MonthYear, e.Year, e.NumArticles, e.GoldsteinScale, e.AvgTone
FROM news_events e LEFT JOIN geo_countries g ON g.code = e.ActionGeo_CountryCode
LEFT JOIN actor_types t ON t.code = e.Actor1Type1Code
