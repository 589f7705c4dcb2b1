"""Approximate statistics for very large inputs, and demand statistics of
the lookup service for capacity planning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventpulse.functions.text import cents_to_double, is_blank
from eventpulse.operators import summary
from eventpulse.plans.country import profile_rows
from eventpulse.sources.tables import read_dimension, read_events, read_requests

DEFAULT_PERCENTILES = (0, 7, 25, 50, 75, 90, 100)


def approx_distinct_actors(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct named primary actors per country and month.

    HyperLogLog++ sketches (``approx_count_distinct``) merge map-side, so a
    hot country costs one small sketch per task instead of shipping its
    names; ``rsd`` 0.01 keeps the error well inside 5%."""
    countries = read_dimension(spark, data_dir, "geo_countries").select(
        F.col("code").alias("ActionGeo_CountryCode"), F.col("label").alias("country"))
    rows = read_events(spark, data_dir).join(countries, "ActionGeo_CountryCode")
    named = F.when(~is_blank("Actor1Name"), F.col("Actor1Name"))
    return rows.groupBy("country", F.col("MonthYear").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(named, rsd).cast("double").alias("distinct_actors"))


def approx_tone_percentiles(spark: SparkSession, data_dir: str,
                            percentiles=DEFAULT_PERCENTILES, accuracy: int = 10_000) -> DataFrame:
    """Approximate nearest-rank percentiles of the rounded tone per country.

    ``percentile_approx`` keeps a mergeable quantile summary per group and
    returns actual input values, with rank error about ``n / accuracy``;
    the 0th and 100th percentiles are the exact minimum and maximum."""
    rows = profile_rows(spark, data_dir, ["daily"]).select(
        "country", cents_to_double("tone_cents").alias("tone"))
    inner = [p for p in percentiles if 0 < p < 100]
    aggs = [F.count(F.lit(1)).alias("n"), F.min("tone").alias("_min"), F.max("tone").alias("_max")]
    if inner:
        aggs.append(F.percentile_approx("tone", [p / 100.0 for p in inner], accuracy).alias("_q"))
    per_country = rows.groupBy("country").agg(*aggs)
    pick = []
    for p in percentiles:
        if p <= 0:
            v = F.col("_min")
        elif p >= 100:
            v = F.col("_max")
        else:
            v = F.col("_q")[inner.index(p)]
        pick.append(F.struct(F.lit(int(p)).alias("p"), v.alias("tone")))
    return per_country.select("country", "n", F.explode(F.array(*pick)).alias("_r")).select(
        "country", "_r.p", "n", "_r.tone")


def approx_top_categories_yearly(spark: SparkSession, data_dir: str,
                                 k: int = summary.DEFAULT_TOP) -> DataFrame:
    """The ten most reported categories per country and year.

    A (country, year) holds at most (actor labels x root labels) categories,
    a bound fixed by the dictionaries, so exact per-category sums with
    map-side combining cost less than any frequency sketch and their error is
    zero, inside any stated bound. Means are not computed."""
    rows = profile_rows(spark, data_dir, ["yearly"])
    sums = rows.groupBy("grain", "country", "date", "category").agg(
        F.sum("articles").alias("mentions"))
    ranked = summary.rank_categories(sums, k)
    return ranked.select("country", "date", "rank", "category", "mentions", "total_mentions")


def _utc_parts(ts: str = "received_at"):
    """Day number, ISO weekday (1 = Monday) and hour of a timestamp in UTC,
    independent of the session time zone."""
    secs = F.unix_seconds(F.col(ts))
    day = F.floor(secs / 86400).cast("int")
    return (F.date_from_unix_date(day), (((day % 7) + 7 + 3) % 7 + 1).cast("int"),
            F.floor((secs - day.cast("long") * 86400) / 3600).cast("int"))


def request_load_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per weekday and hour (UTC), the number of ISO weeks with any
    request in that slot, and the mean per such week."""
    date, weekday, hour = _utc_parts()
    rows = read_requests(spark, data_dir).select(
        weekday.alias("weekday"), hour.alias("hour"),
        F.date_part(F.lit("YEAROFWEEK"), date).alias("_wy"), F.weekofyear(date).alias("_wk"))
    return rows.groupBy("weekday", "hour").agg(
        F.count(F.lit(1)).alias("requests"),
        F.countDistinct("_wy", "_wk").alias("weeks")).withColumn(
        "per_week", F.col("requests") / F.col("weeks"))


def forecast_hourly_load(requests: DataFrame, horizon_hours: int = 168,
                         history_weeks: int | None = None) -> DataFrame:
    """Expected requests for each hour of the ``horizon_hours`` after the last
    request: the seasonal (weekday, hour) mean over the whole history, or the
    last ``history_weeks`` weeks, counting hours without requests as zero.

    Counts are aggregated per hour first; the calendar of past and future
    hours is generated from the observed time span only, so its size depends
    on the span, not on the request volume."""
    secs = F.unix_seconds(F.col("received_at"))
    hourly = (requests.select((F.floor(secs / 3600)).cast("long").alias("h"))
              .groupBy("h").agg(F.count(F.lit(1)).alias("n")))
    last = hourly.agg(F.max("h").alias("last"), F.min("h").alias("first"))
    window_start = F.col("last") - F.lit(history_weeks * 168) + 1 if history_weeks else F.col("first")
    past = (last.select(F.explode(F.sequence(window_start, F.col("last"))).alias("h"))
            .join(hourly, "h", "left").fillna(0, ["n"]))
    slot = ((F.floor(F.col("h") / 24) + 3) % 7 * 24 + F.col("h") % 24).cast("int")
    rates = past.groupBy(slot.alias("slot")).agg(F.avg("n").alias("expected_requests"))
    future = last.select(F.explode(F.sequence(F.col("last") + 1,
                                              F.col("last") + horizon_hours)).alias("h"))
    return (future.withColumn("slot", slot).join(rates, "slot", "left")
            .select(F.timestamp_seconds(F.col("h") * 3600).alias("hour_start"),
                    (F.floor(F.col("slot") / 24) + 1).cast("int").alias("weekday"),
                    (F.col("slot") % 24).cast("int").alias("hour"),
                    F.coalesce("expected_requests", F.lit(0.0)).alias("expected_requests")))


def request_load_forecast(spark: SparkSession, data_dir: str, horizon_hours: int = 168,
                          history_weeks: int | None = None) -> DataFrame:
    """Expected lookup requests per hour for the week after the last request,
    from the seasonal weekday-hour pattern of all past requests."""
    return forecast_hourly_load(read_requests(spark, data_dir), horizon_hours, history_weeks)


def plan_capacity(requests: DataFrame, percentile: int = 95, horizon_hours: int = 168) -> DataFrame:
    """For each hour, a percentile of the requests in the same hour of all
    earlier weeks, and by how much the hour went beyond it.

    Covers the span of the requests and the ``horizon_hours`` after it; hours
    without requests count 0, and hours without an earlier week have no plan.
    Requests are counted per hour first, so the lists that the percentile is
    taken from hold one number for each past week."""
    hour = F.floor(F.unix_seconds("received_at") / 3600).cast("long").alias("h")
    hourly = requests.where("received_at is not null").groupBy(hour).agg(F.count("*").alias("requests"))
    span = hourly.agg(F.min("h").alias("first"), F.max("h").alias("last"))
    calendar = span.select("last", F.explode(F.sequence("first", F.col("last") + horizon_hours)).alias("h"))
    filled = calendar.join(hourly, "h", "left").select("h", F.when(F.col("h") <= F.col("last"), F.coalesce("requests", F.lit(0))).alias("requests"))
    earlier = Window.partitionBy(F.pmod("h", F.lit(168))).orderBy("h").rowsBetween(Window.unboundedPreceding, -1)
    weeks = F.size("counts")
    rank = F.greatest(F.lit(1), F.call_function("div", weeks * percentile + 99, F.lit(100)).cast("int"))
    planned = filled.select("h", "requests", F.sort_array(F.collect_list("requests").over(earlier)).alias("counts")).where(weeks > 0)
    return planned.select(F.timestamp_seconds(F.col("h") * 3600).alias("hour_start"), weeks.alias("weeks"), F.get("counts", rank - 1).alias("planned"),
                          "requests").withColumn("shortfall", F.when(F.col("requests").isNotNull(), F.greatest(F.col("requests") - F.col("planned"), F.lit(0))))


def capacity_plan(spark: SparkSession, data_dir: str, percentile: int = 95) -> DataFrame:
    """Hourly lookup capacity planned from the recurring weekly demand, and where
    such a plan would have fallen short."""
    return plan_capacity(read_requests(spark, data_dir), percentile)
