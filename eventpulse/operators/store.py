"""The serving store of packed summaries and the operators over it.

A stored row is ``(grain, country, date, events, written_at)``, keyed by
``(grain, country, date)``; ``events`` maps each category label to
``{Mentions, avg_score, avg_tone}`` and holds one ``event_count -> {total}``
entry. The store is a Parquet table partitioned by grain and year, so a lookup
or an upsert touches only the files of the grains and years it names.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventpulse.functions.text import INTEGER, parse_int, strip_ws
from eventpulse.operators.summary import stability_class, store_year
from eventpulse.sources import keyed
from eventpulse.sources.schema import GRAINS, SERVED_SCHEMA, SUMMARY_MAP_TYPE

KEY = ["grain", "country", "date"]
# On disk the store also carries the year of each key as a partition column.
STORE_SCHEMA = T.StructType(SERVED_SCHEMA.fields + [T.StructField("year", T.IntegerType(), True)])
TOTAL_ENTRY = "event_count"


def categories_of(events: Column) -> Column:
    """The map without its ``event_count`` entry."""
    return F.map_filter(events, lambda k, v: k != TOTAL_ENTRY)


def stored_total(events: Column) -> Column:
    return F.try_element_at(F.try_element_at(events, F.lit(TOTAL_ENTRY)), F.lit("total"))


def unpack(served: DataFrame) -> DataFrame:
    """One row per category entry (``event_count`` dropped), with the stored
    total alongside; values are copied as stored."""
    entries = served.select(*KEY, F.explode(categories_of(F.col("events"))).alias("category", "m"),
                            stored_total(F.col("events")).alias("total"))
    return entries.select(*KEY, "category",
                          F.try_element_at("m", F.lit("Mentions")).alias("mentions"),
                          F.try_element_at("m", F.lit("avg_score")).alias("avg_score"),
                          F.try_element_at("m", F.lit("avg_tone")).alias("avg_tone"),
                          "total")


def render_json(served: DataFrame) -> DataFrame:
    """Each summary without its total as JSON text; labels are escaped by the
    JSON writer, so apostrophes, quotes and non-ASCII letters survive."""
    return served.select(*KEY, F.to_json(categories_of(F.col("events"))).alias("json"))


def parse_json(rendered: DataFrame) -> DataFrame:
    """The inverse of :func:`render_json`."""
    return rendered.select(*KEY, F.from_json("json", SUMMARY_MAP_TYPE).alias("events"))


def audit(served: DataFrame, max_categories: int = 10) -> DataFrame:
    """Shape faults of each stored summary: too many entries, a missing total
    or metrics, or a total below the sum of the entries' mentions."""
    cats = categories_of(F.col("events"))
    values = F.map_values(cats)
    mentions = F.transform(values, lambda m: F.try_element_at(m, F.lit("Mentions")))
    sum_mentions = F.aggregate(mentions, F.lit(0.0),
                               lambda acc, x: acc + F.coalesce(x, F.lit(0.0)))
    incomplete = F.size(F.filter(values, lambda m: ~(
        F.map_contains_key(m, "Mentions") & F.map_contains_key(m, "avg_score")
        & F.map_contains_key(m, "avg_tone"))))
    total_map = F.try_element_at(F.col("events"), F.lit(TOTAL_ENTRY))
    has_total = F.coalesce(F.map_contains_key(total_map, "total"), F.lit(False))
    out = served.select(*KEY,
                        F.size(cats).alias("categories"),
                        has_total.alias("has_total"),
                        stored_total(F.col("events")).alias("total"),
                        sum_mentions.alias("sum_mentions"),
                        incomplete.alias("incomplete"))
    faulty = ((F.col("categories") > max_categories) | ~F.col("has_total")
              | (F.col("incomplete") > 0)
              | F.coalesce(F.col("total") < F.col("sum_mentions"), F.lit(False)))
    return out.withColumn("faulty", faulty)


def parsed_requests(requests: DataFrame) -> DataFrame:
    """Requests with their outcome-relevant parts: ``_grain`` (the lower-cased,
    untrimmed period if it names a grain), ``_is_date`` (whether the date is an
    integer after trimming) and ``_date`` (its value, NULL if no stored date can
    be as large)."""
    grain = F.lower(F.col("period"))
    return requests.select(
        "*",
        F.when(grain.isin(*GRAINS), grain).alias("_grain"),
        F.coalesce(strip_ws("date").rlike(INTEGER), F.lit(False)).alias("_is_date"),
        parse_int("date").alias("_date"))


def match_requests(requests: DataFrame, served: DataFrame) -> DataFrame:
    """Requests left-joined to the stored row they name (at most one, keys
    being unique), with ``_found``. A NULL in any key part finds nothing."""
    store = served.select(F.col("grain").alias("_grain"), F.col("country").alias("_country"),
                          F.col("date").alias("_date"), F.col("events").alias("_events"),
                          F.lit(True).alias("_found"))
    req = parsed_requests(requests).withColumn("_country", F.col("country"))
    joined = req.join(store, ["_grain", "_country", "_date"], "left")
    return joined.withColumn("_found", F.coalesce("_found", F.lit(False)))


def answer(requests: DataFrame, served: DataFrame) -> DataFrame:
    """One row per stored category of each found request, or one row with
    NULL category and metrics for a miss (or a found summary without
    categories); every request appears."""
    return _answer_rows(match_requests(requests, served))


def _answer_rows(matched: DataFrame) -> DataFrame:
    status = F.when(F.col("_found"), "found").otherwise("missing")
    cats = F.when(F.col("_found"), categories_of(F.col("_events")))
    exploded = matched.select("request_id", status.alias("status"),
                              F.explode_outer(cats).alias("category", "m"))
    return exploded.select(
        "request_id", "status", "category",
        F.try_element_at("m", F.lit("Mentions")).alias("mentions"),
        F.try_element_at("m", F.lit("avg_score")).alias("avg_score"),
        F.try_element_at("m", F.lit("avg_tone")).alias("avg_tone"),
        F.when(F.col("category").isNotNull(), stability_class()).alias("stability"))


def answer_from_store(requests: DataFrame, store_path: str) -> DataFrame:
    """:func:`answer` against a partitioned store on disk, so lookups can run
    against the store a load just wrote. The join keys include the store's
    partition columns (grain and the year of the date)."""
    spark = requests.sparkSession
    stored = keyed.read_keyed(spark, store_path, STORE_SCHEMA)
    req = parsed_requests(requests).withColumn(
        "_year", store_year(F.col("_grain"), F.col("_date"))).withColumn("_country", F.col("country"))
    rows = stored.select(F.col("grain").alias("_grain"), F.col("year").alias("_year"),
                         F.col("country").alias("_country"), F.col("date").alias("_date"),
                         F.col("events").alias("_events"), F.lit(True).alias("_found"))
    matched = req.join(rows, ["_grain", "_year", "_country", "_date"], "left").withColumn(
        "_found", F.coalesce("_found", F.lit(False)))
    return _answer_rows(matched)


def find_summary(served: DataFrame, country: str | None, period: str | None, date: str | None) -> DataFrame:
    """The stored row that a caller names, or no row.

    The period is lower-cased and must name a grain, the date must be an integer
    once white space around it is gone, and the country matches exactly. All
    three are compared as values, so the filters reach the scan."""
    grain = period.lower() if period is not None else None
    digits = re.fullmatch("[+-]?[0-9]+", date.strip()) if date is not None else None
    value = int(digits[0]) if digits and len(digits[0]) <= 18 else None
    if country is None or grain not in GRAINS or value is None or abs(value) >= 2 ** 31:
        return served.where(F.lit(False)).select(*KEY, "events")
    named = (F.col("grain") == grain) & (F.col("country") == country) & (F.col("date") == value)
    if "year" in served.columns:  # a store's partitions
        named &= F.col("year") == store_year(F.lit(grain), F.lit(value))
    return served.where(named).select(*KEY, "events")


def missed_keys(requests: DataFrame, served: DataFrame) -> DataFrame:
    """``grain, country, date, requests``: each key that requests name properly
    and that the store lacks, with the number of requests for it."""
    asked = parsed_requests(requests).groupBy(F.col("_grain").alias("grain"), "country", F.col("_date").alias("date")).agg(F.count("*").alias("requests"))
    return asked.dropna(subset=list(KEY)).join(served.select(*KEY), list(KEY), "left_anti")


def outcome() -> Column:
    return (F.when(F.col("_grain").isNull(), "bad_period")
            .when(~F.col("_is_date"), "bad_date")
            .when(~F.col("_found"), "no_row")
            .otherwise("found"))


def miss_report(requests: DataFrame, served: DataFrame) -> DataFrame:
    """Requests per UTC day of receipt and outcome."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86400).cast("int"))
    return (match_requests(requests, served)
            .groupBy(day.alias("day"), outcome().alias("outcome"))
            .agg(F.count(F.lit(1)).alias("requests")))


def stamp(new: DataFrame, written_at: Column | None = None) -> DataFrame:
    """New serving rows with their write time."""
    return new.select(*KEY, "events",
                      (written_at if written_at is not None else F.current_timestamp())
                      .alias("written_at"))


class SummaryStore:
    """A keyed serving store on Parquet, partitioned by ``grain`` and year.

    ``upsert`` rewrites only the (grain, year) partitions that new rows touch
    (see :func:`eventpulse.sources.keyed.replace_keys`): a failed run leaves
    the store as it was and rerunning the same upsert gives the same store.
    Files are sorted by (country, date) within a partition, so a point lookup
    reads few row groups.
    """

    PARTITIONS = ("grain", "year")

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def read(self) -> DataFrame:
        return keyed.read_keyed(self.spark, self.path, STORE_SCHEMA).select(*SERVED_SCHEMA.names)

    def initialize(self, rows: DataFrame) -> SummaryStore:
        """Start the store with ``rows``, unless there is one already."""
        keyed.start_table(self.spark, self.path, rows.withColumn("year", store_year(F.col("grain"), F.col("date"))),
                          self.PARTITIONS, STORE_SCHEMA, sort_by=("country", "date"))
        return self

    def find(self, country: str | None, period: str | None, date: str | None) -> DataFrame:
        """The stored row that a caller names (see :func:`find_summary`), read
        from the files of its grain and year alone."""
        return find_summary(keyed.read_keyed(self.spark, self.path, STORE_SCHEMA), country, period, date)

    def upsert(self, new: DataFrame, staging: str) -> None:
        """Replace or add the keys of ``new`` (rows with ``grain, country,
        date, events`` and optionally ``written_at``)."""
        if "written_at" not in new.columns:
            new = stamp(new)
        new = new.withColumn("year", store_year(F.col("grain"), F.col("date")))
        keyed.replace_keys(self.spark, self.path, new, KEY, self.PARTITIONS, staging,
                           STORE_SCHEMA, sort_by=("country", "date"))
