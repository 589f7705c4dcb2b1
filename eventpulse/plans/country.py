"""Country summaries: for each country and day, month or year, the kinds of
event that drew the most articles, with their average stability score and tone.

Each job takes a session and the folder holding the tables, and returns a
DataFrame; nothing is collected. One plan per job: a pruned scan of the event
table, row-level validation in the scan's stage, three broadcast dictionary
joins, a partially aggregated shuffle per category and a small shuffle per
period for the ranking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventpulse.functions.text import cents_to_double, mean_of_cents
from eventpulse.operators import clean, summary
from eventpulse.session import new_work_dir
from eventpulse.sources.schema import GRAINS
from eventpulse.sources.tables import Dimensions, read_events


def profile_rows(spark: SparkSession, data_dir: str, grains=("daily",), fan_out: bool = True) -> DataFrame:
    """Kept, decoded events of the given grains, with exact internal measures."""
    return clean.category_profile_rows(read_events(spark, data_dir),
                                       Dimensions.load(spark, data_dir), grains, fan_out=fan_out)


def clean_events_category_profile(spark: SparkSession, data_dir: str,
                                  grain: str = "daily") -> DataFrame:
    """One category-labelled row per surviving event: the input of the summaries."""
    return clean.category_profile(read_events(spark, data_dir), Dimensions.load(spark, data_dir),
                                  grain)


def category_stats_all(spark: SparkSession, data_dir: str, grain: str = "daily") -> DataFrame:
    """Article sum, twice-rounded mean score and tone and event count for every
    country, period and category, with no cut."""
    stats = summary.category_stats(profile_rows(spark, data_dir, [grain]))
    return stats.select("country", "date", "category", "mentions", "avg_score", "avg_tone",
                        "events")


def ranked_categories_all(spark: SparkSession, data_dir: str, grain: str = "daily") -> DataFrame:
    """Every category of each country and period ranked by articles, with the
    period total: the full list the top ten is cut from."""
    ranked = summary.rank_categories(summary.category_stats(profile_rows(spark, data_dir, [grain])),
                                     k=None)
    return summary.summary_columns(ranked)


def country_summary(spark: SparkSession, data_dir: str, grain: str = "daily",
                    k: int = summary.DEFAULT_TOP) -> DataFrame:
    """The top ``k`` categories per country and period of one grain."""
    ranked = summary.rank_categories(summary.category_stats(profile_rows(spark, data_dir, [grain])), k)
    return summary.summary_columns(ranked)


def country_summary_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country and day, the ten categories with most articles."""
    return country_summary(spark, data_dir, "daily")


def country_summary_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country and month (validated on the month column), the top ten."""
    return country_summary(spark, data_dir, "monthly")


def country_summary_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country and year (validated on the year column), the top ten."""
    return country_summary(spark, data_dir, "yearly")


def country_summary_all_grains(spark: SparkSession, data_dir: str,
                               k: int = summary.DEFAULT_TOP) -> DataFrame:
    """Daily, monthly and yearly summaries from one read of the events.

    Each event row is fanned out to its three grains within the scan's stage,
    each validated on its own period column; one category shuffle and one
    ranking shuffle then serve all three grains."""
    rows = profile_rows(spark, data_dir, GRAINS)
    ranked = summary.rank_categories(summary.category_stats(rows), k)
    return summary.summary_columns(ranked, with_grain=True)


def packed_summaries(spark: SparkSession, data_dir: str, grains=GRAINS,
                     k: int = summary.DEFAULT_TOP) -> DataFrame:
    """Serving rows ``(grain, country, date, events)`` for the given grains.

    Several grains share the shuffles of one (see :func:`eventpulse.operators.summary.fan_out_sums`)."""
    keys, several = ["grain", "country", "date"], len(grains) > 1
    rows = profile_rows(spark, data_dir, grains, fan_out=not several)
    if several:
        rows = summary.fan_out_sums(rows, grains)
        keys.append("year")
    ranked = summary.rank_categories(summary.category_stats(rows, [*keys, "category"]), k, keys)
    return summary.pack(ranked, keys, sort=several).select("grain", "country", "date", "events")


def country_summary_packed_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily summaries in the serving form: a nested map of the top categories
    and the day's total per country and day."""
    return packed_summaries(spark, data_dir, ["daily"]).select("country", "date", "events")


def classify_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily summary rows with their display class from the sign of avg_score."""
    return country_summary_daily(spark, data_dir).withColumn(
        "stability", summary.stability_class())


def category_share_by_country(spark: SparkSession, data_dir: str,
                              grain: str = "monthly") -> DataFrame:
    """Each category's share of its country's articles in the period."""
    sums = (profile_rows(spark, data_dir, [grain]).groupBy("country", "date", "category")
            .agg(F.sum("articles").alias("mentions")))
    total = F.sum("mentions").over(Window.partitionBy("country", "date"))
    return (sums.withColumn("total_mentions", total)
            .withColumn("share", F.when(F.col("total_mentions") != 0,
                                        F.col("mentions") / F.col("total_mentions"))))


def country_daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw place code and event day as stored: rows received, rows kept by
    the daily rules and their articles.

    Every row carries its validation outcome (dictionary membership by left
    broadcast joins), so one scan and one partially aggregated shuffle give
    all three counts."""
    reasons = clean.rejection_reasons(read_events(spark, data_dir),
                                      Dimensions.load(spark, data_dir), "daily")
    kept = F.col("reason") == "kept"
    return reasons.groupBy(F.col("ActionGeo_CountryCode").alias("country_code"),
                           F.col("period").alias("day")).agg(
        F.count(F.lit(1)).alias("received"),
        F.count(F.when(kept, 1)).alias("kept"),
        F.coalesce(F.sum(F.when(kept, F.col("_articles"))), F.lit(0)).alias("articles"))


def validate_events_with_reasons(spark: SparkSession, data_dir: str, grain: str = "daily",
                                 quarantine_dir: str | None = None) -> DataFrame:
    """Count event rows by the first validation rule they fail, or ``kept``.

    The rejected rows, with their reason and the fields the rules read, are
    written to a quarantine table (Parquet, partitioned by reason); the counts
    come from a second, partially aggregated pass over the same columns."""
    events = read_events(spark, data_dir)
    reasons = clean.rejection_reasons(events, Dimensions.load(spark, data_dir), grain)
    target = quarantine_dir or new_work_dir(spark, "rejected_events")
    clean.rejected_rows(reasons).write.mode("overwrite").partitionBy("reason").parquet(target)
    return reasons.groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))


def nearest_rank_percentiles(values: DataFrame, group: str, value: str,
                             percentiles=(0, 7, 25, 50, 75, 90, 100)) -> DataFrame:
    """Exact nearest-rank percentiles per group: for each ``p`` the value of
    rank ``max(1, ceil(p * n / 100))`` in the group's sorted values.

    Values are first counted per distinct value, so a hot group only ships its
    distinct values through the shuffle; a running count over them then marks
    which ranks each distinct value covers, with no join against the
    percentile list. The window holds one row per distinct value of a group:
    bounded for rounded values such as tone in hundredths; for values of
    unbounded cardinality use the approximate percentiles instead."""
    counted = values.filter(F.col(value).isNotNull()).groupBy(group, value).agg(
        F.count(F.lit(1)).alias("_c"))
    w_all = Window.partitionBy(group)
    w_run = w_all.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = (counted.withColumn("_n", F.sum("_c").over(w_all))
           .withColumn("_upto", F.sum("_c").over(w_run)))
    ps = F.array(*[F.lit(int(p)) for p in percentiles])

    def rank(p):
        return F.greatest(F.lit(1).cast("long"), ((p * F.col("_n") + 99) / 100).cast("long"))

    covers = F.filter(ps, lambda p: (F.col("_upto") - F.col("_c") < rank(p))
                      & (rank(p) <= F.col("_upto")))
    return cum.select(group, F.explode(covers).alias("p"), F.col("_n").alias("n"), value)


def nearest_rank_percentile(spark: SparkSession, data_dir: str,
                            percentiles=(0, 7, 25, 50, 75, 90, 100)) -> DataFrame:
    """Nearest-rank percentiles of the rounded tone per country over the
    events the daily rules keep."""
    rows = profile_rows(spark, data_dir, ["daily"]).select("country", "tone_cents")
    out = nearest_rank_percentiles(rows, "country", "tone_cents", percentiles)
    return out.select("country", "p", "n", cents_to_double("tone_cents").alias("tone"))


def period_total_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each country's monthly article total with the sum of its daily
    totals over the month; the two grains validate different date columns,
    so they may legitimately differ."""
    rows = profile_rows(spark, data_dir, ["daily", "monthly"])
    totals = rows.groupBy("grain", "country", "date").agg(F.sum("articles").alias("total"))
    month = F.when(F.col("grain") == "daily", (F.col("date") - F.col("date") % 100) / 100) \
        .otherwise(F.col("date")).cast("int")
    per_month = totals.groupBy("country", month.alias("month")).agg(
        F.sum(F.when(F.col("grain") == "monthly", F.col("total"))).alias("monthly_total"),
        F.sum(F.when(F.col("grain") == "daily", F.col("total"))).alias("daily_sum"))
    return per_month.withColumn(
        "equal", F.coalesce(F.col("monthly_total") == F.col("daily_sum"), F.lit(False)))


def country_tone_trend(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Per country and day, the day's articles and mean tone next to the same
    figures over the trailing ``days`` calendar days, for monitoring how a
    country's coverage and mood move.

    Events are those the daily rules keep; tone means are of the per-event
    rounded tone, rounded to two places, halves away from zero. Days whose
    number is not a real calendar date have no place on the calendar and are
    left out. The window runs over one row per (country, day), so a country
    holding many events still holds at most one row per calendar day."""
    rows = profile_rows(spark, data_dir, ["daily"])
    per_day = rows.groupBy("country", "date").agg(
        F.sum("articles").alias("articles"), F.sum("tone_cents").alias("_tone"),
        F.count(F.lit(1)).alias("_events"))
    day = F.to_date(F.try_to_timestamp(F.col("date").cast("string"), F.lit("yyyyMMdd")))
    dated = per_day.withColumn("_day", F.datediff(day, F.lit("1970-01-01").cast("date"))).filter(
        F.col("_day").isNotNull() & (F.col("date") >= 10000101) & (F.col("date") <= 99991231))
    trailing = Window.partitionBy("country").orderBy("_day").rangeBetween(-(days - 1), 0)
    return dated.select(
        "country", "date", "articles",
        mean_of_cents(F.col("_tone"), F.col("_events")).alias("avg_tone"),
        F.sum("articles").over(trailing).alias("trailing_articles"),
        mean_of_cents(F.sum("_tone").over(trailing), F.sum("_events").over(trailing))
        .alias("trailing_avg_tone"),
        F.count(F.lit(1)).over(trailing).alias("trailing_days"))
