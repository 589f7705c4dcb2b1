"""Category statistics, ranking and the packed serving form of a summary.

Shuffle plan of a summary: the per-category aggregate shuffles partial sums on
``(grain, country, date, category)`` (map-side combine absorbs hot countries and
big news days), then the ranking shuffles the already aggregated rows on
``(grain, country, date)``. A period holds at most (actor labels x root labels)
categories, a bound fixed by the dictionaries, so the second shuffle is small.

Summaries of several grains can be summed up before events are repeated for each
grain (:func:`fan_out_sums`), so that both shuffles carry a third of the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventpulse.functions.text import mean_of_cents

DEFAULT_TOP = 10


def category_sums(rows: DataFrame, keys: Sequence[str] = ("grain", "country", "date", "category")
                  ) -> DataFrame:
    """Exact mergeable sums per category: ``mentions``, ``score_sum``,
    ``tone_sum`` (hundredths) and ``events``. Partial sums from any split of
    the input add up to the same result, which is what makes incremental and
    streaming refreshes exact. A row is one event, or as many as its column
    ``events`` says."""
    return rows.groupBy(*keys).agg(
        F.sum("articles").alias("mentions"),
        F.sum("score_cents").alias("score_sum"),
        F.sum("tone_cents").alias("tone_sum"),
        (F.sum("events") if "events" in rows.columns else F.count(F.lit(1))).alias("events"))


def store_year(grain: Column, date: Column) -> Column:
    """The year a stored key falls in, the store's second partition level."""
    return (F.when(grain == "daily", (date - date % 10000) / 10000)
            .when(grain == "monthly", (date - date % 100) / 100)
            .otherwise(date)).cast("int")


def fan_out_sums(dated: DataFrame, grains: Sequence[str]) -> DataFrame:
    """Rows for :func:`category_stats` with ``grain``, ``date`` and ``year`` from
    events with a date column for each grain.

    Events of one country, category and set of dates are summed up first. The sums
    are then dealt to tasks by country and year, once for each year that their
    dates fall in, and only there repeated for the grains. Aggregates and windows
    whose keys include country and year need no further shuffle. However many
    events a country has, its year holds at most a row for each category and day.
    Each row turns into one per grain, so there are as many times the partitions,
    which keeps a task's memory from growing with the number of grains."""
    sums = category_sums(dated, ["country", "category", *grains])
    years = F.array_compact(F.array_distinct(F.array(*[store_year(F.lit(g), F.col(g)) for g in grains])))
    partitions = len(grains) * int(dated.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = sums.select("*", F.explode(years).alias("year")).repartition(partitions, "country", "year")
    periods = F.filter(F.array(*[F.struct(F.lit(g).alias("grain"), F.col(g).alias("date")) for g in grains]),
                       lambda x: store_year(x["grain"], x["date"]) == F.col("year"))
    return dealt.select("*", F.explode(periods).alias("_g")).select(
        "_g.grain", "country", "_g.date", "year", "category", F.col("mentions").alias("articles"),
        F.col("score_sum").alias("score_cents"), F.col("tone_sum").alias("tone_cents"), "events")


def finish_stats(sums: DataFrame) -> DataFrame:
    """Turn exact sums into the published statistics: means of the per-row
    rounded values, rounded again to two places, halves away from zero."""
    keys = [c for c in sums.columns if c not in ("mentions", "score_sum", "tone_sum", "events")]
    return sums.select(*keys, "mentions",
                       mean_of_cents(F.col("score_sum"), F.col("events")).alias("avg_score"),
                       mean_of_cents(F.col("tone_sum"), F.col("events")).alias("avg_tone"),
                       "events")


def category_stats(rows: DataFrame, keys: Sequence[str] = ("grain", "country", "date", "category")
                   ) -> DataFrame:
    return finish_stats(category_sums(rows, keys))


def rank_categories(stats: DataFrame, k: int | None = DEFAULT_TOP,
                    period_keys: Sequence[str] = ("grain", "country", "date")) -> DataFrame:
    """Rank categories within each period by mentions, descending.

    Equal mentions are ordered by category label so the cut is reproducible.
    ``total_mentions`` sums every category of the period, before the cut; with
    ``k`` only ranks ``1..k`` remain (a hard cut: ties do not extend it).
    """
    period = Window.partitionBy(*period_keys)
    ordered = period.orderBy(F.col("mentions").desc(), F.col("category").asc())
    ranked = (stats
              .withColumn("total_mentions", F.sum("mentions").over(period))
              .withColumn("rank", F.row_number().over(ordered)))
    if k is not None:
        ranked = ranked.filter(F.col("rank") <= k)
    return ranked


def summary_columns(ranked: DataFrame, with_grain: bool = False) -> DataFrame:
    cols = ["country", "date", "rank", "category", "mentions", "avg_score", "avg_tone",
            "total_mentions"]
    return ranked.select(*(["grain"] if with_grain else []), *cols)


def pack(ranked: DataFrame, period_keys: Sequence[str] = ("grain", "country", "date"),
         sort: bool = False) -> DataFrame:
    """The serving form: one row per period with a map from each kept category
    to ``{Mentions, avg_score, avg_tone}`` plus ``event_count -> {total}``.

    Map values share one type, so ``Mentions`` is a double holding a whole
    number. Groups are at most ``k`` rows, the cut having been applied. With
    ``sort`` the entries stand in order of rank even where the aggregation hands
    on a period's rows in another order."""
    top = F.collect_list(F.struct("rank", "category", "mentions", "avg_score", "avg_tone"))
    entries = F.transform(F.sort_array(top) if sort else top, lambda x: F.struct(x["category"], F.create_map(
        F.lit("Mentions"), x["mentions"].cast("double"), F.lit("avg_score"), x["avg_score"], F.lit("avg_tone"), x["avg_tone"])))
    grouped = ranked.groupBy(*period_keys).agg(
        F.map_from_entries(entries).alias("_top"),
        F.first("total_mentions").alias("_total"))
    total = F.create_map(F.lit("event_count"),
                         F.create_map(F.lit("total"), F.col("_total").cast("double")))
    return grouped.select(*period_keys, F.map_concat("_top", total).alias("events"))


def stability_class(score_col: str = "avg_score"):
    """Display class from the sign of the rounded average score: ``danger``
    below zero, ``success`` above, ``info`` otherwise (zero or NULL)."""
    s = F.col(score_col)
    return F.when(s < 0, "danger").when(s > 0, "success").otherwise("info")
