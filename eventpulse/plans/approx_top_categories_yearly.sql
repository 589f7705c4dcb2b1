-- Reference SQL (DuckDB) for approx_top_categories_yearly: the ten most reported categories per country and year
WITH raw AS (
    SELECT *, Year AS period FROM news_events
),
reasons AS (
    SELECT *,
        CASE WHEN coalesce(Actor1Type1Code, '') = '' THEN coalesce(Actor2Type1Code, '') ELSE Actor1Type1Code END AS actor_code,
        CASE
            WHEN regexp_full_match(coalesce(ActionGeo_CountryCode, ''), '[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') THEN 'missing_country'
            WHEN regexp_full_match(coalesce(period, ''), '[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') THEN 'missing_date'
            WHEN regexp_full_match(coalesce(Actor1Type1Code, ''), '[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') AND regexp_full_match(coalesce(Actor2Type1Code, ''), '[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') THEN 'missing_actor'
            WHEN regexp_full_match(coalesce(EventRootCode, ''), '[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') THEN 'missing_root'
            WHEN regexp_full_match(coalesce(NumArticles, ''), '[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') OR regexp_full_match(coalesce(GoldsteinScale, ''), '[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') OR regexp_full_match(coalesce(AvgTone, ''), '[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') THEN 'missing_measure'
            WHEN NOT ((regexp_full_match(coalesce(period, ''), '[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*[+-]?[0-9]+[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') AND TRY_CAST(regexp_replace(coalesce(period, ''), '^[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS INTEGER) IS NOT NULL) AND (regexp_full_match(coalesce(NumArticles, ''), '[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*[+-]?[0-9]+[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') AND TRY_CAST(regexp_replace(coalesce(NumArticles, ''), '^[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS BIGINT) IS NOT NULL)
                      AND (regexp_full_match(coalesce(GoldsteinScale, ''), '[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') AND isfinite(TRY_CAST(regexp_replace(coalesce(GoldsteinScale, ''), '^[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE)) AND TRY_CAST(regexp_replace(coalesce(GoldsteinScale, ''), '^[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DECIMAL(18,2)) IS NOT NULL) AND (regexp_full_match(coalesce(AvgTone, ''), '[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') AND isfinite(TRY_CAST(regexp_replace(coalesce(AvgTone, ''), '^[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE)) AND TRY_CAST(regexp_replace(coalesce(AvgTone, ''), '^[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DECIMAL(18,2)) IS NOT NULL)) THEN 'bad_number'
        END AS rule
    FROM raw
),
profile AS (
    SELECT r.GLOBALEVENTID AS event_id, g.label AS country,
        CAST(regexp_replace(coalesce(r.period, ''), '^[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS INTEGER) AS date,
        t.label || ':' || a.label AS category,
        CAST(regexp_replace(coalesce(r.NumArticles, ''), '^[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS BIGINT) AS articles,
        CAST(TRY_CAST(regexp_replace(coalesce(r.GoldsteinScale, ''), '^[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DECIMAL(18,2)) * 100 AS BIGINT) AS score_c,
        CAST(TRY_CAST(regexp_replace(coalesce(r.AvgTone, ''), '^[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DECIMAL(18,2)) * 100 AS BIGINT) AS tone_c
    FROM reasons r
    JOIN geo_countries g ON g.code = r.ActionGeo_CountryCode
    JOIN actor_types t ON t.code = r.actor_code
    JOIN root_actions a ON a.code = 'C' || r.EventRootCode
    WHERE r.rule IS NULL
),
stats AS (
    SELECT country, date, category, sum(articles) AS mentions,
        (sign(sum(score_c)) * ((2 * abs(sum(score_c)) + count(*)) // (2 * count(*))))::DOUBLE / 100.0 AS avg_score,
        (sign(sum(tone_c)) * ((2 * abs(sum(tone_c)) + count(*)) // (2 * count(*))))::DOUBLE / 100.0 AS avg_tone,
        count(*) AS events
    FROM profile
    GROUP BY country, date, category
),
ranked AS (
    SELECT *, sum(mentions) OVER (PARTITION BY country, date) AS total_mentions,
        CAST(row_number() OVER (PARTITION BY country, date ORDER BY mentions DESC, category ASC) AS INTEGER) AS rank
    FROM stats
)
SELECT country, date, rank, category, mentions, total_mentions FROM ranked WHERE rank <= 10
