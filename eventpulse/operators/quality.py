"""Data-quality audits of the event table.

Each audit is one scan with a partially aggregated shuffle: per-column checks
are evaluated side by side in one aggregate (or unpivoted into
``(column, value)`` pairs and counted), never as one job per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventpulse.functions.text import is_blank, parse_finite_double, parse_int, strip_ws
from eventpulse.sources.schema import EVENT_COLUMNS

DEFAULT_BLANK_COLUMNS = ("ActionGeo_CountryCode", "SQLDATE", "Actor1Type1Code", "EventRootCode",
                         "NumArticles", "GoldsteinScale", "AvgTone")
DEFAULT_MIN_LENGTHS = (("SQLDATE", 8), ("DATEADDED", 8), ("MonthYear", 6), ("Year", 4),
                       ("EventRootCode", 2), ("ActionGeo_CountryCode", 2))
DEFAULT_DATE_FORMATS = (("SQLDATE", "yyyyMMdd"), ("DATEADDED", "yyyyMMdd"),
                        ("MonthYear", "yyyyMM"), ("Year", "yyyy"))


def blank_fields(events: DataFrame, columns: Sequence[str] = DEFAULT_BLANK_COLUMNS) -> DataFrame:
    """Per event row: the chosen columns that are blank, in parameter order."""
    names = F.array(*[F.when(is_blank(c), F.lit(c)) for c in columns])
    blank = F.filter(names, lambda x: x.isNotNull())
    return events.select(F.col("GLOBALEVENTID").alias("event_id"),
                         (F.size(blank) > 0).alias("any_blank"),
                         blank.alias("blank_columns"))


def short_fields(events: DataFrame, min_lengths=DEFAULT_MIN_LENGTHS) -> DataFrame:
    """Rows and short values per fixed-width column; NULL has length 0."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for j, (c, n) in enumerate(min_lengths):
        aggs.append(F.count(F.when(F.length(F.coalesce(F.col(c), F.lit(""))) < n, 1))
                    .alias(f"short_rows_{j}"))
    wide = events.agg(*aggs)
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(int(n)).alias("min_length"),
                 F.col("rows").alias("rows"), F.col(f"short_rows_{j}").alias("short_rows"))
        for j, (c, n) in enumerate(min_lengths)])).alias("r")).select("r.*")


def _digits_pattern(fmt: str) -> str:
    return "^" + "".join("[0-9]" if ch.isalpha() else "\\" + ch for ch in fmt) + r"\z"


def is_valid_date(c: Column | str, fmt: str) -> Column:
    """Exactly the format's digits, zero-padded, naming a real proleptic
    Gregorian date. NULL is invalid."""
    c = F.col(c) if isinstance(c, str) else c
    shape = F.coalesce(c.rlike(_digits_pattern(fmt)), F.lit(False))
    return shape & F.try_to_timestamp(c, F.lit(fmt)).isNotNull()


def parse_date(c: str, fmt: str = "yyyyMMdd") -> Column:
    return F.when(is_valid_date(c, fmt), F.to_date(F.try_to_timestamp(F.col(c), F.lit(fmt))))


def invalid_dates(events: DataFrame, formats=DEFAULT_DATE_FORMATS) -> DataFrame:
    """Rows and invalid values per (column, format) pair."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for j, (c, fmt) in enumerate(formats):
        aggs.append(F.count(F.when(~is_valid_date(c, fmt), 1)).alias(f"invalid_{j}"))
    wide = events.agg(*aggs)
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(fmt).alias("format"),
                 F.col("rows").alias("rows"), F.col(f"invalid_{j}").alias("invalid_rows"))
        for j, (c, fmt) in enumerate(formats)])).alias("r")).select("r.*")


def row_digest(columns: Sequence[str]) -> Column:
    """SHA-256 of a row's values, equal for equal rows only: each value's length
    (-1 for NULL) goes in before the values, so neither NULL and '' nor values
    split differently over the columns look the same."""
    lengths = [F.coalesce(F.octet_length(c), F.lit(-1)).cast("string") for c in columns]
    return F.unhex(F.sha2(F.concat_ws("|", *lengths, F.concat_ws("", *columns)), 256))


def duplicate_events(events: DataFrame) -> DataFrame:
    """Event ids held by several rows: ``copies`` and distinct ``versions``.

    Two aggregates, both combined map-side: rows are first counted per
    distinct version (all 58 columns, by their digest, so that only ids and
    digests are shuffled; exact repeats collapse before the shuffle, and one
    id's versions spread over tasks by their full hash), then the (id, count)
    pairs are counted per id. An id holding a large share of the rows never
    lands whole in one task. NULL equals NULL and differs from ''."""
    versions = events.groupBy("GLOBALEVENTID", row_digest(EVENT_COLUMNS).alias("_version")).agg(F.count(F.lit(1)).alias("_n"))
    per_id = versions.groupBy("GLOBALEVENTID").agg(F.sum("_n").alias("copies"),
                                                   F.count(F.lit(1)).alias("versions"))
    return (per_id.filter(F.col("copies") > 1)
            .select(F.col("GLOBALEVENTID").alias("event_id"), "copies", "versions"))


def late_events(events: DataFrame, late_days: int = 30) -> DataFrame:
    """Per publication day: counted rows, rows more than ``late_days`` late,
    the largest lag and the oldest event date touched."""
    event_day = parse_date("SQLDATE")
    added = parse_date("DATEADDED")
    counted = events.select(event_day.alias("event_day"), added.alias("added")).filter(
        F.col("event_day").isNotNull() & F.col("added").isNotNull())
    lag = F.datediff("added", "event_day")
    return counted.groupBy("added").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(lag > late_days, 1)).alias("late_rows"),
        F.max(lag).alias("max_lag_days"),
        F.min("event_day").alias("oldest_event"))


def goldstein_mismatch(events: DataFrame, scores: DataFrame) -> DataFrame:
    """Per known event code: rows with a finite reported score and how many of
    them differ numerically from the code's nominal score."""
    s = scores.select(F.col("cameo_code").alias("EventCode"), F.col("goldstein").alias("nominal"))
    checked = events.select("EventCode", "GoldsteinScale").filter(
        parse_finite_double("GoldsteinScale").isNotNull()).join(s, "EventCode")
    reported = strip_ws("GoldsteinScale").try_cast("decimal(38,18)")
    differs = ~F.coalesce(reported == F.col("nominal"), F.lit(False))
    return checked.groupBy(F.col("EventCode").alias("event_code"), "nominal").agg(
        F.count(F.lit(1)).alias("checked"), F.count(F.when(differs, 1)).alias("mismatched"))


def column_profile(events: DataFrame) -> DataFrame:
    """Rows, NULLs, blanks, exact distinct values and longest value of every
    column. Values are unpivoted into (column, value) pairs and counted per
    pair first, so a column whose one value fills a third of the rows costs a
    single map-side counter, and distinct counts need no per-column pass."""
    pairs = events.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in EVENT_COLUMNS
    ])).alias("p")).select("p.*")
    per_value = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    blank = F.col("value").isNotNull() & (strip_ws("value") == "")
    return per_value.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
        F.coalesce(F.sum(F.when(blank, F.col("n"))), F.lit(0)).alias("blanks"),
        F.count("value").alias("distinct_values"),
        F.max(F.length("value")).alias("max_length"))


def date_consistency(events: DataFrame) -> DataFrame:
    """Per stored year: rows whose day, month and year columns agree."""
    d = F.col("SQLDATE")
    ok = (F.coalesce(d.rlike(r"^[0-9]{8}\z"), F.lit(False))
          & F.coalesce(F.col("MonthYear") == F.substring(d, 1, 6), F.lit(False))
          & F.coalesce(F.col("Year") == F.substring(d, 1, 4), F.lit(False)))
    return events.groupBy(F.col("Year").alias("year")).agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(ok, 1)).alias("consistent_rows"))


def unknown_codes(events: DataFrame, checks: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """Values of coded columns that match no dictionary code.

    ``checks`` lists ``(column, dictionary with a code column, prefix)``; the
    prefix is prepended to the value before matching. Values are counted per
    (column, value) before the anti-join, so the join sees distinct values
    only. NULL and blank values are not counted."""
    pairs = events.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("code"))
        for c, _, _ in checks])).alias("p")).select("p.*")
    counted = (pairs.filter(~is_blank("code")).groupBy("column_name", "code")
               .agg(F.count(F.lit(1)).alias("rows")))
    known = None
    for c, dictionary, prefix in checks:
        part = dictionary.select(F.lit(c).alias("column_name"),
                                 F.col("code").alias("_lookup"))
        known = part if known is None else known.unionByName(part)
    prefixes = F.create_map(*[x for c, _, p in checks for x in (F.lit(c), F.lit(p))])
    lookup = F.concat(F.coalesce(F.element_at(prefixes, F.col("column_name")), F.lit("")),
                      F.col("code"))
    return (counted.withColumn("_lookup", lookup)
            .join(known, ["column_name", "_lookup"], "left_anti")
            .select("column_name", "code", "rows"))


def label_collisions(dictionaries: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Labels held by two or more codes of one dictionary, with the codes in
    code-point order. Dictionaries are small, so each label's code list is
    bounded by the dictionary's size."""
    parts = None
    for name, d in dictionaries:
        p = d.select(F.lit(name).alias("dictionary"), "label", "code")
        parts = p if parts is None else parts.unionByName(p)
    grouped = parts.groupBy("dictionary", "label").agg(
        F.sort_array(F.collect_list("code")).alias("codes"))
    return (grouped.withColumn("n", F.size("codes")).filter(F.col("n") >= 2)
            .select("dictionary", "label", "codes", "n"))


def missing_countries(events: DataFrame, countries: DataFrame) -> DataFrame:
    """Place codes that ``countries(code, label)`` lacks, with the country name
    that most of their events give: what follows the last comma of the place name.

    ``support`` is the share of that name among events that name a country;
    ``same_as`` is the code that the dictionary has for the name already."""
    code = F.col("ActionGeo_CountryCode")
    unknown = events.where(~is_blank(code)).join(countries.select(F.col("code").alias("_known")), code == F.col("_known"), "left_anti")
    name = F.nullif(strip_ws(F.substring_index("ActionGeo_FullName", ",", -1)), F.lit(""))
    named = unknown.groupBy(code.alias("code"), name.alias("name")).agg(
        F.count("*").alias("n"), F.coalesce(F.sum(parse_int("NumArticles", "long")), F.lit(0)).alias("articles"))
    has_name = F.col("name").isNotNull()
    found = named.groupBy("code").agg(
        F.sum("n").alias("events"), F.sum("articles").alias("articles"),
        F.min(F.when(has_name, F.struct((-F.col("n")).alias("less"), "name"))).alias("best"), F.sum(F.when(has_name, F.col("n"))).alias("naming"))
    labels = countries.groupBy(F.col("label").alias("suggested")).agg(F.min("code").alias("same_as"))
    return (found.select("code", "events", "articles", F.col("best.name").alias("suggested"), (-F.col("best.less") / F.col("naming")).alias("support"))
            .join(labels, "suggested", "left").select("code", "events", "articles", "suggested", "support", "same_as"))
