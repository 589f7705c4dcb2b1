"""The actor profile: per country and period, the actor types ranked by articles.

It differs from the category profile on purpose: country and actor 1's type are
decoded leniently (unknown becomes ``''`` and the row is then dropped), there is
no fallback to actor 2, measures only need to be non-empty, and numbers are
truncated to integers, so ``'3.7'`` articles count as 3 and junk becomes NULL
while the row stays.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventpulse.functions.text import round_half_away, truncate_int
from eventpulse.sources.tables import Dimensions

# Grain name -> the truncated period column of the cleaned actor profile.
ACTOR_PERIOD = {"daily": "day", "monthly": "month", "yearly": "year"}


def _non_empty(c: str):
    return F.col(c).isNotNull() & (F.col(c) != "")


def decode_leniently(events: DataFrame, dims: Dimensions) -> DataFrame:
    """All events with the labels ``country`` and ``actor`` of the place and of
    actor 1's type, ``''`` where a code is NULL or unknown."""
    c = dims.countries.select(F.col("code").alias("_cc"), F.col("label").alias("_country"))
    a = dims.actor_types.select(F.col("code").alias("_ac"), F.col("label").alias("_actor"))
    return (events.join(c, F.col("ActionGeo_CountryCode") == F.col("_cc"), "left")
            .join(a, F.col("Actor1Type1Code") == F.col("_ac"), "left")
            .select(*events.columns, F.coalesce("_country", F.lit("")).alias("country"), F.coalesce("_actor", F.lit("")).alias("actor")))


def non_empty_events(events: DataFrame, dims: Dimensions) -> DataFrame:
    """Leniently decoded events whose labels, article count, score and tone are
    neither NULL nor ``''``.

    The test of the measures is a plain comparison, so it reaches the Parquet
    scan as a pushed filter; the two lenient decodes are broadcast left joins."""
    measures = events.filter(_non_empty("NumArticles") & _non_empty("GoldsteinScale") & _non_empty("AvgTone"))
    return decode_leniently(measures, dims).filter((F.col("country") != "") & (F.col("actor") != ""))


def clean_actor_profile(events: DataFrame, dims: Dimensions) -> DataFrame:
    """``country, day, month, year, actor, articles, goldstein, tone``."""
    return non_empty_events(events, dims).select(
        "country",
        truncate_int("SQLDATE").alias("day"),
        truncate_int("MonthYear").alias("month"),
        truncate_int("Year").alias("year"),
        "actor",
        truncate_int("NumArticles").alias("articles"),
        truncate_int("GoldsteinScale").alias("goldstein"),
        truncate_int("AvgTone").alias("tone"))


def with_grain_dates(cleaned: DataFrame, grains: Sequence[str]) -> DataFrame:
    """``grain, country, date, actor, articles, goldstein, tone``; with several
    grains each row is repeated once per grain, in the same stage."""
    grains = list(grains)
    measures = ["country", "actor", "articles", "goldstein", "tone"]
    if len(grains) == 1:
        return cleaned.select(F.lit(grains[0]).alias("grain"),
                              F.col(ACTOR_PERIOD[grains[0]]).alias("date"), *measures)
    choices = F.array(*[F.struct(F.lit(g).alias("grain"), F.col(ACTOR_PERIOD[g]).alias("date"))
                        for g in grains])
    return (cleaned.select(F.explode(choices).alias("_g"), *measures)
            .select("_g.grain", "_g.date", *measures))


def actor_rollup(rows: DataFrame, keys: Sequence[str] = ("grain", "country", "date", "actor")
                 ) -> DataFrame:
    """Total articles and whole-number means (halves away from zero) of the
    truncated score and tone; NULLs are skipped, all-NULL gives NULL."""
    agg = rows.groupBy(*keys).agg(
        F.sum("articles").alias("articles"),
        F.sum("goldstein").alias("_gs"), F.count("goldstein").alias("_gn"),
        F.sum("tone").alias("_ts"), F.count("tone").alias("_tn"))
    return agg.select(*keys, "articles",
                      round_half_away(F.col("_gs"), F.col("_gn")).alias("goldstein"),
                      round_half_away(F.col("_ts"), F.col("_tn")).alias("tone"))


def rank_actors(rollup: DataFrame, k: int | None = None,
                period_keys: Sequence[str] = ("grain", "country", "date")) -> DataFrame:
    """Actors ranked by articles (NULL last; equal articles by actor label),
    with the period's article total (NULL as 0) taken before any cut."""
    period = Window.partitionBy(*period_keys)
    ordered = period.orderBy(F.col("articles").desc_nulls_last(), F.col("actor").asc())
    ranked = (rollup
              .withColumn("total_articles", F.sum(F.coalesce("articles", F.lit(0))).over(period))
              .withColumn("rank", F.row_number().over(ordered)))
    if k is not None:
        ranked = ranked.filter(F.col("rank") <= k)
    return ranked
