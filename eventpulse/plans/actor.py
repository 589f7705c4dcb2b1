"""Actor summaries: per country and day, month or year, every actor type
ranked by the articles its events drew, with whole-number average stability
score and tone, and the period's article total."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from eventpulse.operators import actor
from eventpulse.sources.schema import GRAINS
from eventpulse.sources.tables import Dimensions, read_events

_ROLLUP_COLUMNS = ["country", "date", "actor", "articles", "goldstein", "tone"]
_SUMMARY_COLUMNS = ["country", "date", "rank", "actor", "articles", "goldstein", "tone",
                    "total_articles"]


def _cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    return actor.clean_actor_profile(read_events(spark, data_dir), Dimensions.load(spark, data_dir))


def clean_events_actor_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned actor-profile table, persisted (memory, spilling to disk) so
    that the daily, monthly and yearly rollups over it read the events once."""
    return _cleaned(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)


def actor_rollups(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The three rollups over one persisted cleaned table."""
    cleaned = clean_events_actor_profile(spark, data_dir)
    return {g: actor.actor_rollup(actor.with_grain_dates(cleaned, [g])).select(*_ROLLUP_COLUMNS)
            for g in GRAINS}


def actor_rollup(spark: SparkSession, data_dir: str, grain: str) -> DataFrame:
    rows = actor.with_grain_dates(_cleaned(spark, data_dir), [grain])
    return actor.actor_rollup(rows).select(*_ROLLUP_COLUMNS)


def actor_rollup_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country, day and actor type: articles and rounded mean score and tone."""
    return actor_rollup(spark, data_dir, "daily")


def actor_rollup_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country, month and actor type, computed from events (not from days)."""
    return actor_rollup(spark, data_dir, "monthly")


def actor_rollup_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country, year and actor type, computed from events."""
    return actor_rollup(spark, data_dir, "yearly")


def actor_summary(spark: SparkSession, data_dir: str, grain: str = "daily",
                  k: int | None = None) -> DataFrame:
    rows = actor.with_grain_dates(_cleaned(spark, data_dir), [grain])
    return actor.rank_actors(actor.actor_rollup(rows), k).select(*_SUMMARY_COLUMNS)


def actor_summary_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country and day, every actor type ranked by articles, with the total."""
    return actor_summary(spark, data_dir, "daily")


def actor_summary_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country and month, every actor type ranked by articles, with the total."""
    return actor_summary(spark, data_dir, "monthly")


def actor_summary_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country and year, every actor type ranked by articles, with the total."""
    return actor_summary(spark, data_dir, "yearly")


def actor_summary_all_grains(spark: SparkSession, data_dir: str,
                             k: int | None = None) -> DataFrame:
    """All three actor summaries from one cleaning pass: each cleaned row fans
    out to its three period keys in the same stage, then one aggregate and
    one ranking shuffle serve every grain."""
    rows = actor.with_grain_dates(_cleaned(spark, data_dir), GRAINS)
    return actor.rank_actors(actor.actor_rollup(rows), k).select("grain", *_SUMMARY_COLUMNS)
