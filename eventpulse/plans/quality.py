"""Data-quality and dictionary jobs: audits of the event table, code-table
reduction and decoding with the code tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventpulse.functions.text import parse_finite_double, parse_int
from eventpulse.operators import decode, quality
from eventpulse.sources.tables import read_dimension, read_events, read_table


def audit_blank_fields(spark: SparkSession, data_dir: str,
                       columns=quality.DEFAULT_BLANK_COLUMNS) -> DataFrame:
    """Every event row flagged with the chosen columns that are blank."""
    return quality.blank_fields(read_events(spark, data_dir), columns)


def audit_short_fields(spark: SparkSession, data_dir: str,
                       min_lengths=quality.DEFAULT_MIN_LENGTHS) -> DataFrame:
    """Values shorter than their fixed width, per column."""
    return quality.short_fields(read_events(spark, data_dir), min_lengths)


def audit_invalid_dates(spark: SparkSession, data_dir: str,
                        formats=quality.DEFAULT_DATE_FORMATS) -> DataFrame:
    """Values that are not real dates in their column's format, per column."""
    return quality.invalid_dates(read_events(spark, data_dir), formats)


def duplicate_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event ids held by several rows, with their number of differing versions."""
    return quality.duplicate_events(read_events(spark, data_dir))


def late_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per publication day: late events and the oldest event date touched,
    which are the periods a refresh must recompute."""
    return quality.late_events(read_events(spark, data_dir))


def goldstein_code_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event code: reported stability scores that differ from the nominal one."""
    scores = read_table(spark, data_dir, "cameo_scores")
    return quality.goldstein_mismatch(read_events(spark, data_dir), scores)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, NULLs, blanks, distinct values and longest value of every column."""
    return quality.column_profile(read_events(spark, data_dir))


def date_column_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored year, events whose day, month and year columns agree."""
    return quality.date_consistency(read_events(spark, data_dir))


def unknown_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coded values unknown to their dictionaries, per column and value."""
    countries = read_dimension(spark, data_dir, "geo_countries")
    actors = read_dimension(spark, data_dir, "actor_types")
    roots = read_dimension(spark, data_dir, "root_actions")
    cameo = read_table(spark, data_dir, "cameo_codes").select(F.col("cameo_code").alias("code"))
    checks = [("ActionGeo_CountryCode", countries, ""), ("Actor1Type1Code", actors, ""),
              ("Actor2Type1Code", actors, ""), ("EventRootCode", roots, "C"),
              ("EventCode", cameo, "")]
    return quality.unknown_codes(read_events(spark, data_dir), checks)


def dimension_label_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary labels shared by several codes, whose events merge in every summary."""
    return quality.label_collisions([(n, read_table(spark, data_dir, n).select("code", "label"))
                                     for n in ("geo_countries", "actor_types", "root_actions")])


def code_table_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The actor code lists reduced to one label per kind and code."""
    return decode.dedup_code_table(read_table(spark, data_dir, "actor_code_tables"))


def decode_actor_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both actors' country, group, ethnicity, religions and types as labels."""
    return decode.decode_attributes(read_events(spark, data_dir),
                                    read_table(spark, data_dir, "actor_code_tables"))


def actor_attribute_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and articles per month by actor 1's country and religion labels.

    Only the two needed attributes are decoded; articles are parsed in the
    scan's stage, before the partially aggregated shuffle."""
    wanted = [a for a in decode.ACTOR_ATTRIBUTES if a[0] in ("country", "religion1")]
    decoded = decode.decode_attributes(read_events(spark, data_dir),
                                       read_table(spark, data_dir, "actor_code_tables"),
                                       actors=(1,), attributes=wanted,
                                       keep=("MonthYear", "NumArticles"))
    return decoded.groupBy(F.col("MonthYear").alias("month"), "a1_country", "a1_religion1").agg(
        F.count(F.lit(1)).alias("events"),
        F.coalesce(F.sum(parse_int("NumArticles", "long")), F.lit(0)).alias("articles"))


def decode_event_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptions of each event's codes and its code's nominal stability score."""
    out = decode.decode_event_codes(read_events(spark, data_dir),
                                    read_table(spark, data_dir, "cameo_codes"),
                                    read_table(spark, data_dir, "cameo_scores"))
    return out.select(F.col("GLOBALEVENTID").alias("event_id"), "event_desc", "base_desc",
                      "root_desc", "nominal_goldstein")


def event_code_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year and root action: events, articles, and mean reported against
    mean nominal stability score (means not rounded).

    The nominal score is joined per row (broadcast); the root description is
    joined after the aggregate, onto one row per (year, root code)."""
    scores = read_table(spark, data_dir, "cameo_scores").select(
        F.col("cameo_code").alias("EventCode"), F.col("goldstein").alias("_nominal"))
    rows = read_events(spark, data_dir).join(scores, "EventCode", "left")
    agg = rows.groupBy(F.col("Year").alias("year"), F.col("EventRootCode").alias("root_code")).agg(
        F.count(F.lit(1)).alias("events"),
        F.coalesce(F.sum(parse_int("NumArticles", "long")), F.lit(0)).alias("articles"),
        F.avg(parse_finite_double("GoldsteinScale")).alias("avg_reported"),
        F.avg(F.col("_nominal").cast("double")).alias("avg_nominal"))
    desc = read_table(spark, data_dir, "cameo_codes").select(
        F.col("cameo_code").alias("root_code"), F.col("description").alias("root_desc"))
    return agg.join(desc, "root_code", "left").select(
        "year", "root_code", "root_desc", "events", "articles", "avg_reported", "avg_nominal")


def recover_unknown_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries that all summaries lose because the dictionary lacks their code,
    with the entries that would bring them back."""
    return quality.missing_countries(read_events(spark, data_dir), read_dimension(spark, data_dir, "geo_countries"))
