-- Reference SQL (DuckDB) for project_by_grain: the raw fields the daily summary reads
SELECT GLOBALEVENTID AS event_id, ActionGeo_CountryCode AS country_code, period, Actor1Type1Code AS actor1,
    Actor2Type1Code AS actor2, EventRootCode AS root, NumArticles AS articles, GoldsteinScale AS score, AvgTone AS tone FROM (SELECT *, SQLDATE AS period FROM news_events)
