"""The country-summary and actor-profile jobs step by step.

Each function returns the table after one stage of the summary plans, built
from the same operators those plans use, so every stage can be inspected and
tested on its own: the projection by grain, the required-field and numeric
rules, typing, the actor fallback, the dictionary filter and decode, the
per-period collections and maps, the lenient decode and non-empty filter of
the actor profile, code tables, the dictionaries, a partitioned copy of the
event table and SQL over registered views.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventpulse.functions.text import cents_to_double, parse_int
from eventpulse.operators import actor, clean, store, summary
from eventpulse.plans.country import profile_rows
from eventpulse.session import new_work_dir
from eventpulse.sources.schema import EVENT_SCHEMA
from eventpulse.sources.tables import Dimensions, read_events, read_table

_BY_YEAR_SCHEMA = T.StructType(EVENT_SCHEMA.fields + [T.StructField("event_year", T.IntegerType())])


def _prepared(spark: SparkSession, data_dir: str, grain: str) -> DataFrame:
    projected = clean.with_periods(read_events(spark, data_dir), [grain])
    return clean.prepare(projected).withColumn("_rule", clean.first_failed_rule())


def _raw_fields(df: DataFrame) -> DataFrame:
    return df.select(F.col("GLOBALEVENTID").alias("event_id"),
                     F.col("ActionGeo_CountryCode").alias("country_code"), "period",
                     F.col("Actor1Type1Code").alias("actor1"),
                     F.col("Actor2Type1Code").alias("actor2"),
                     F.col("EventRootCode").alias("root"),
                     F.col("NumArticles").alias("articles"),
                     F.col("GoldsteinScale").alias("score"), F.col("AvgTone").alias("tone"))


def project_by_grain(spark: SparkSession, data_dir: str, grain: str = "daily") -> DataFrame:
    """The nine fields the summaries read, as raw text; the period comes from
    the grain's column (day, month, or the year for any other grain)."""
    return _raw_fields(clean.with_periods(read_events(spark, data_dir), [grain]))


def filter_required_fields(spark: SparkSession, data_dir: str, grain: str = "daily") -> DataFrame:
    """Rows whose country, period, root action and three measures are
    non-blank after trimming, with at least one non-blank actor type."""
    prepared = _prepared(spark, data_dir, grain)
    return _raw_fields(prepared.filter(F.col("_rule").isNull() | (F.col("_rule") == "bad_number")))


def filter_parsable_numbers(spark: SparkSession, data_dir: str, grain: str = "daily") -> DataFrame:
    """Rows that also have an integer period and article count and finite
    decimal score and tone."""
    return _raw_fields(_prepared(spark, data_dir, grain).filter(F.col("_rule").isNull()))


def _typed(spark: SparkSession, data_dir: str, grain: str, *codes: Column) -> DataFrame:
    return _prepared(spark, data_dir, grain).filter(F.col("_rule").isNull()).select(
        F.col("ActionGeo_CountryCode").alias("country_code"), F.col("_date").alias("date"), *codes,
        F.col("_articles").alias("articles"), cents_to_double("_score").alias("score"), cents_to_double("_tone").alias("tone"))


def typed_events(spark: SparkSession, data_dir: str, grain: str = "daily") -> DataFrame:
    """Valid rows typed, without the event id: integer period and articles,
    score and tone rounded to two places, halves away from zero."""
    return _typed(spark, data_dir, grain, F.col("Actor1Type1Code").alias("actor1"), F.col("Actor2Type1Code").alias("actor2"),
                  F.col("EventRootCode").alias("root"))


def actor_fallback(spark: SparkSession, data_dir: str, grain: str = "daily") -> DataFrame:
    """Typed rows with the chosen actor type: actor 2's only when actor 1's is
    exactly empty."""
    return _typed(spark, data_dir, grain, clean.chosen_actor().alias("actor"), F.col("EventRootCode").alias("root"))


def _decoded(spark: SparkSession, data_dir: str, grain: str) -> DataFrame:
    rows = _typed(spark, data_dir, grain, clean.chosen_actor().alias("actor_code"), F.col("EventRootCode").alias("root"),
                  F.concat(F.lit("C"), F.col("EventRootCode")).alias("root_code"))
    return clean.decode_codes(rows, Dimensions.load(spark, data_dir))


def filter_known_codes(spark: SparkSession, data_dir: str, grain: str = "daily") -> DataFrame:
    """Rows whose country, chosen actor type and root action are all known to
    their dictionaries (exact match), codes unchanged."""
    return _decoded(spark, data_dir, grain).select("country_code", "date", F.col("actor_code").alias("actor"), "root", "articles", "score", "tone")


def decode_strict(spark: SparkSession, data_dir: str, grain: str = "daily") -> DataFrame:
    """Known rows with the three codes replaced by labels."""
    return _decoded(spark, data_dir, grain).select("country", "date", F.col("actor").alias("actor_label"), "action", "articles", "score", "tone")


def collect_categories(spark: SparkSession, data_dir: str, grain: str = "daily") -> DataFrame:
    """Every category of each country and period with its metrics, gathered
    under the period key and sorted by label. A period holds at most (actor
    labels x root labels) categories, so each list is bounded."""
    stats = summary.category_stats(profile_rows(spark, data_dir, [grain]))
    entry = F.struct("category", "mentions", "avg_score", "avg_tone")
    return stats.groupBy("country", "date").agg(
        F.array_sort(F.collect_list(entry)).alias("categories"))


def period_totals(spark: SparkSession, data_dir: str, grain: str = "daily") -> DataFrame:
    """Articles over all categories of each country and period (before any cut)."""
    return profile_rows(spark, data_dir, [grain]).groupBy("country", "date").agg(
        F.sum("articles").alias("total_mentions"))


def _top(spark: SparkSession, data_dir: str, grain: str) -> DataFrame:
    return summary.rank_categories(summary.category_stats(profile_rows(spark, data_dir, [grain])))


def top_metrics_map(spark: SparkSession, data_dir: str, grain: str = "daily") -> DataFrame:
    """Per country and period, the kept top categories mapped to their
    ``{avg_score, avg_tone}``."""
    metrics = F.create_map(F.lit("avg_score"), F.col("avg_score"),
                           F.lit("avg_tone"), F.col("avg_tone"))
    return _top(spark, data_dir, grain).groupBy("country", "date").agg(
        F.map_from_entries(F.collect_list(F.struct("category", metrics))).alias("metrics"))


def nested_metrics_map(spark: SparkSession, data_dir: str, grain: str = "daily") -> DataFrame:
    """Per country and period, the kept categories mapped to
    ``{Mentions, avg_score, avg_tone}``, without the total entry."""
    packed = summary.pack(_top(spark, data_dir, grain))
    return packed.select("country", "date", store.categories_of(F.col("events")).alias("events"))


def preview_summary(spark: SparkSession, data_dir: str, n: int = 1) -> DataFrame:
    """The first ``n`` packed daily summaries in (country, date) order, the
    row a daily load prints."""
    packed = summary.pack(_top(spark, data_dir, "daily"))
    return packed.select("country", "date", "events").orderBy("country", "date").limit(n)


_LENIENT = ("country", "actor", "SQLDATE", "MonthYear", "Year", "NumArticles", "GoldsteinScale", "AvgTone")


def decode_with_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event with country and actor 1's type decoded leniently: the
    label, or '' when the code is NULL or unknown."""
    events = actor.decode_leniently(read_events(spark, data_dir), Dimensions.load(spark, data_dir))
    return events.select(F.col("GLOBALEVENTID").alias("event_id"), *_LENIENT)


def filter_non_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leniently decoded events whose country, actor and three measures are
    neither NULL nor ''; white space passes, dates are not tested."""
    events = actor.non_empty_events(read_events(spark, data_dir), Dimensions.load(spark, data_dir))
    return events.select(F.col("GLOBALEVENTID").alias("event_id"), *_LENIENT)


def scan_code_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """All code tables as ``(code_table, code, value)`` text, one value per
    exact code (the smallest), so joins against them never fan out."""
    actor = read_table(spark, data_dir, "actor_code_tables").select(
        F.col("kind").alias("code_table"), "code", F.col("label").alias("value"))
    cameo = read_table(spark, data_dir, "cameo_codes").select(
        F.lit("cameo_codes").alias("code_table"), F.col("cameo_code").alias("code"),
        F.col("description").alias("value"))
    scores = read_table(spark, data_dir, "cameo_scores").select(
        F.lit("cameo_scores").alias("code_table"), F.col("cameo_code").alias("code"),
        F.col("goldstein").cast("string").alias("value"))
    return (actor.unionByName(cameo).unionByName(scores)
            .groupBy("code_table", "code").agg(F.min("value").alias("value")))


def core_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three summary dictionaries as one ``(dictionary, code, label)`` table."""
    return (read_table(spark, data_dir, "geo_countries").select(
        F.lit("geo_countries").alias("dictionary"), "code", "label")
        .unionByName(read_table(spark, data_dir, "actor_types").select(
            F.lit("actor_types").alias("dictionary"), "code", "label"))
        .unionByName(read_table(spark, data_dir, "root_actions").select(
            F.lit("root_actions").alias("dictionary"), "code", "label")))


def convert_to_parquet(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """A copy of the event table partitioned by event year, so that jobs over
    some years read only those years' files.

    The partition value is the year parsed from ``Year`` (``-1`` when it is
    not an integer); ``Year`` itself stays a data column, unchanged. No
    shuffle: a year holding most events is written by every task in parallel,
    each task sorting its rows by year so it keeps one file open at a time."""
    target = target or new_work_dir(spark, "news_events_by_year")
    year = F.coalesce(parse_int("Year"), F.lit(-1)).alias("event_year")
    (read_events(spark, data_dir).select("*", year).sortWithinPartitions("event_year")
     .write.mode("overwrite").partitionBy("event_year").parquet(target))
    return spark.read.schema(_BY_YEAR_SCHEMA).parquet(target).select(*EVENT_SCHEMA.names)


_ACTOR_ROLLUPS_SQL = """
    SELECT '{grain}' AS grain, country, {period} AS date, actor, SUM(articles) AS articles,
           CASE WHEN COUNT(goldstein) > 0 THEN CAST(SIGN(SUM(goldstein))
                * ((2 * ABS(SUM(goldstein)) + COUNT(goldstein)) DIV (2 * COUNT(goldstein)))
                AS DOUBLE) END AS goldstein,
           CASE WHEN COUNT(tone) > 0 THEN CAST(SIGN(SUM(tone))
                * ((2 * ABS(SUM(tone)) + COUNT(tone)) DIV (2 * COUNT(tone)))
                AS DOUBLE) END AS tone
    FROM {view}
    GROUP BY country, {period}, actor"""


def sql_over_views(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The daily, monthly and yearly actor rollups as SQL text over one
    registered view of the cleaned actor profile.

    The view is cached, the three rollups are written while the cache is
    live (so the events are cleaned once for all three), and the view is then
    dropped, which also releases the cache. Returns the written rollups."""
    target = target or new_work_dir(spark, "actor_rollups_sql")
    view = f"actor_profile_{uuid.uuid4().hex[:8]}"
    actor.clean_actor_profile(read_events(spark, data_dir),
                              Dimensions.load(spark, data_dir)).createOrReplaceTempView(view)
    spark.catalog.cacheTable(view, StorageLevel.MEMORY_AND_DISK)
    try:
        query = " UNION ALL ".join(_ACTOR_ROLLUPS_SQL.format(grain=g, period=p, view=view)
                                   for g, p in (("daily", "day"), ("monthly", "month"),
                                                ("yearly", "year")))
        spark.sql(query).write.mode("overwrite").parquet(target)
    finally:
        spark.catalog.dropTempView(view)
    return spark.read.parquet(target)
