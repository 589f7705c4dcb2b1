-- Reference SQL (DuckDB) for actor_rollup_daily: articles and rounded means per country, day and actor type
WITH cleaned AS (
    SELECT coalesce(g.label, '') AS country,
        CASE WHEN regexp_full_match(coalesce(e.SQLDATE, ''), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_extract(e.SQLDATE, '^([+-]?[0-9]+)', 1) AS INTEGER) END AS day, CASE WHEN regexp_full_match(coalesce(e.MonthYear, ''), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_extract(e.MonthYear, '^([+-]?[0-9]+)', 1) AS INTEGER) END AS month, CASE WHEN regexp_full_match(coalesce(e.Year, ''), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_extract(e.Year, '^([+-]?[0-9]+)', 1) AS INTEGER) END AS year,
        coalesce(t.label, '') AS actor,
        CASE WHEN regexp_full_match(coalesce(e.NumArticles, ''), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_extract(e.NumArticles, '^([+-]?[0-9]+)', 1) AS INTEGER) END AS articles, CASE WHEN regexp_full_match(coalesce(e.GoldsteinScale, ''), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_extract(e.GoldsteinScale, '^([+-]?[0-9]+)', 1) AS INTEGER) END AS goldstein, CASE WHEN regexp_full_match(coalesce(e.AvgTone, ''), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_extract(e.AvgTone, '^([+-]?[0-9]+)', 1) AS INTEGER) END AS tone
    FROM news_events e
    LEFT JOIN geo_countries g ON g.code = e.ActionGeo_CountryCode
    LEFT JOIN actor_types t ON t.code = e.Actor1Type1Code
    WHERE coalesce(g.label, '') <> '' AND coalesce(t.label, '') <> ''
      AND e.NumArticles <> '' AND e.GoldsteinScale <> '' AND e.AvgTone <> ''
),
rollup AS (
    SELECT country, day AS date, actor, sum(articles) AS articles,
        CASE WHEN count(goldstein) > 0 THEN (sign(sum(goldstein)) * ((2 * abs(sum(goldstein)) + count(goldstein)) // (2 * count(goldstein))))::DOUBLE END AS goldstein,
        CASE WHEN count(tone) > 0 THEN (sign(sum(tone)) * ((2 * abs(sum(tone)) + count(tone)) // (2 * count(tone))))::DOUBLE END AS tone
    FROM cleaned GROUP BY country, day, actor
)
SELECT * FROM rollup
