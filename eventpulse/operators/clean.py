"""Validation, typing and decoding of news events for the country summaries.

The category profile keeps an event when its place country, period, root action,
article count, stability score and tone are present, the numbers parse, and the
place country, the actor type and the root action are all known to their
dictionaries. Each kept event becomes one row labelled with its country name and
its category ``"<actor type label>:<root action label>"``.

Several grains can be cleaned in one pass: each event is validated, parsed and
decoded once, then fanned out to one row per grain whose period column is
valid, inside the same stage, so one scan feeds daily, monthly and yearly
summaries together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventpulse.functions.text import (
    EXACT_WHOLE,
    cents_to_double,
    coalesce_blank,
    is_blank,
    is_empty,
    parse_cents,
    parse_finite_double,
    parse_int,
    strip_ws,
)
from eventpulse.sources.schema import period_column
from eventpulse.sources.tables import Dimensions

# Validation rules in the order they are tested; a rejected row is reported
# under the first rule it fails.
REJECT_REASONS: tuple[str, ...] = (
    "missing_country", "missing_date", "missing_actor", "missing_root",
    "missing_measure", "bad_number", "unknown_code",
)

_USED = ("GLOBALEVENTID", "ActionGeo_CountryCode", "Actor1Type1Code", "Actor2Type1Code",
         "EventRootCode", "NumArticles", "GoldsteinScale", "AvgTone")


def with_periods(events: DataFrame, grains: Sequence[str]) -> DataFrame:
    """Project the columns the summaries read, plus ``grain`` and ``period``.

    With one grain the period is just that grain's column; with several, each
    row is repeated once per grain (a narrow ``explode``, no shuffle).
    """
    grains = list(grains)
    if len(grains) == 1:
        return events.select(F.lit(grains[0]).alias("grain"),
                             F.col(period_column(grains[0])).alias("period"), *_USED)
    choices = F.array(*[F.struct(F.lit(g).alias("grain"), F.col(period_column(g)).alias("period"))
                        for g in grains])
    return (events.select(F.explode(choices).alias("_g"), *_USED)
            .select("_g.grain", "_g.period", *_USED))


def chosen_actor() -> Column:
    """Actor 2's type only when actor 1's is exactly empty (NULL counts as
    empty); no trimming, so a blank actor 1 stays and later fails decoding."""
    return F.when(is_empty("Actor1Type1Code"), coalesce_blank("Actor2Type1Code")) \
        .otherwise(F.col("Actor1Type1Code"))


_MEASURES = ("period", "NumArticles", "GoldsteinScale", "AvgTone")


def parse_measures(df: DataFrame, with_period: bool = True) -> DataFrame:
    """Trim the measures (and the period) once, then parse them once:
    ``_articles`` (long), ``_score``/``_tone`` (whole hundredths) and
    ``_date`` (int). The trimmed text stays alongside as ``_s_<column>``."""
    columns = [c for c in _MEASURES if with_period or c != "period"]
    trimmed = df.select(
        "*", *[strip_ws(F.coalesce(F.col(c), F.lit(""))).alias(f"_s_{c}") for c in columns])
    parsed = [parse_int("_s_NumArticles", "long", stripped=True).alias("_articles"),
              parse_cents("_s_GoldsteinScale", stripped=True).alias("_score"),
              parse_cents("_s_AvgTone", stripped=True).alias("_tone")]
    if with_period:
        parsed.append(parse_int("_s_period", stripped=True).alias("_date"))
    return trimmed.select("*", *parsed)


def prepare(projected: DataFrame) -> DataFrame:
    """Rows of :func:`with_periods` with trimmed and parsed period and
    measures, for the ordered rules and the audits; raw fields stay."""
    return parse_measures(projected)


def first_failed_rule() -> Column:
    """Name of the first row-level rule a prepared row fails, NULL if it
    passes all. Dictionary membership is tested separately, by joins."""
    def empty(c):
        return F.col(f"_s_{c}") == ""
    return (F.when(is_blank("ActionGeo_CountryCode"), "missing_country")
            .when(empty("period"), "missing_date")
            .when(is_blank("Actor1Type1Code") & is_blank("Actor2Type1Code"), "missing_actor")
            .when(is_blank("EventRootCode"), "missing_root")
            .when(empty("NumArticles") | empty("GoldsteinScale") | empty("AvgTone"),
                  "missing_measure")
            .when(F.col("_date").isNull() | F.col("_articles").isNull()
                  | F.col("_score").isNull() | F.col("_tone").isNull(), "bad_number"))


def keep_if(condition: Column, row: Column) -> Column:
    """A generator giving ``row``'s fields as columns when ``condition``
    holds and no row otherwise: a filter and a projection in one step.

    A plain ``filter`` would be pushed below the projection that parses the
    fields and evaluate every parse twice; the condition of a generator
    stays where it is, so each field is parsed once per row."""
    return F.inline(F.when(condition, F.array(row)))


def decode_codes(rows: DataFrame, dims: Dimensions) -> DataFrame:
    """Rows whose ``country_code``, ``actor_code`` and ``root_code`` are all known
    to their dictionaries, with the labels ``country``, ``actor`` and ``action``."""
    c = dims.countries.select(F.col("code").alias("country_code"), F.col("label").alias("country"))
    a = dims.actor_types.select(F.col("code").alias("actor_code"), F.col("label").alias("actor"))
    r = dims.root_actions.select(F.col("code").alias("root_code"), F.col("label").alias("action"))
    return rows.join(c, "country_code").join(a, "actor_code").join(r, "root_code")


def category_profile_rows(events: DataFrame, dims: Dimensions,
                          grains: Sequence[str] = ("daily",),
                          with_event_id: bool = False, carried: Sequence[str] = (), fan_out: bool = True) -> DataFrame:
    """Kept, decoded events with internal exact columns:
    ``grain, [event_id,] country, date, category, articles, score_cents,
    tone_cents``, then the ``carried`` columns as they are. The event id is only
    read when asked for, so the summaries scan eight columns of the event table.

    The rules that do not depend on the grain, the measure parsing and the
    three dictionary joins run once per event row; only then is each row fanned
    out to the grains whose period column holds an integer. The kept rows are
    exactly those :func:`rejection_reasons` marks ``kept``.

    Without ``fan_out`` each event stays one row: in place of ``grain`` and
    ``date`` it has a column named after each grain, which holds the event's date
    in that grain, or NULL (see :func:`eventpulse.operators.summary.fan_out_sums`)."""
    grains = list(grains)
    periods = sorted({period_column(g) for g in grains})
    ids = ["event_id"] if with_event_id else []
    id_field = [F.col("GLOBALEVENTID").alias("event_id")] if with_event_id else []
    parsed = parse_measures(events.select(*dict.fromkeys([*_USED, *periods, *carried])), with_period=False)
    valid = (~is_blank("ActionGeo_CountryCode")
             & ~(is_blank("Actor1Type1Code") & is_blank("Actor2Type1Code"))
             & ~is_blank("EventRootCode")
             & F.col("_articles").isNotNull() & F.col("_score").isNotNull()
             & F.col("_tone").isNotNull())
    kept = F.struct(
        *id_field,
        F.col("ActionGeo_CountryCode").alias("country_code"),
        chosen_actor().alias("actor_code"),
        F.concat(F.lit("C"), F.col("EventRootCode")).alias("root_code"),
        F.col("_articles").alias("articles"), F.col("_score").alias("score_cents"),
        F.col("_tone").alias("tone_cents"), *periods, *carried)
    typed = parsed.select(keep_if(valid, kept))
    decoded = (decode_codes(typed, dims)
               .select(*ids, "country",
                       F.concat("actor", F.lit(":"), "action").alias("category"),
                       "articles", "score_cents", "tone_cents", *periods, *carried))
    if not fan_out:
        return decoded.select(*ids, "country", *[parse_int(period_column(g)).alias(g) for g in grains], "category",
                              "articles", "score_cents", "tone_cents", *carried)
    dated = F.filter(F.array(*[
        F.struct(F.lit(g).alias("grain"), parse_int(period_column(g)).alias("date"))
        for g in grains]), lambda x: x["date"].isNotNull())
    fanned = decoded.select(F.explode(dated).alias("_g"), *decoded.columns)
    return fanned.select("_g.grain", *ids, "country", "_g.date", "category", "articles",
                         "score_cents", "tone_cents", *carried)


def category_profile(events: DataFrame, dims: Dimensions, grain: str = "daily") -> DataFrame:
    """Public form: ``event_id, country, date, category, articles, score, tone``
    with score and tone as doubles rounded to two places."""
    rows = category_profile_rows(events, dims, [grain], with_event_id=True, carried=["GoldsteinScale", "AvgTone"])

    def value(cents: str, text: str) -> Column:
        """Beyond the hundredths that a double holds, a value is as close as its text."""
        return F.when(F.abs(F.col(cents)) < EXACT_WHOLE, cents_to_double(cents)).otherwise(parse_finite_double(text))

    return rows.select("event_id", "country", "date", "category", "articles",
                       value("score_cents", "GoldsteinScale").alias("score"), value("tone_cents", "AvgTone").alias("tone"))


def rejection_reasons(events: DataFrame, dims: Dimensions, grain: str = "daily") -> DataFrame:
    """Every event row with ``reason``: the first rule it fails, or ``kept``.

    Membership is a left join per dictionary, so no row is lost or repeated
    (dictionary codes are unique)."""
    projected = prepare(with_periods(events, [grain])).withColumn("reason", first_failed_rule())
    c = dims.countries.select(F.col("code").alias("_c"), F.lit(True).alias("_c_ok"))
    a = dims.actor_types.select(F.col("code").alias("_a"), F.lit(True).alias("_a_ok"))
    r = dims.root_actions.select(F.col("code").alias("_r"), F.lit(True).alias("_r_ok"))
    joined = (projected
              .withColumn("_actor", chosen_actor())
              .withColumn("_root", F.concat(F.lit("C"), F.col("EventRootCode")))
              .join(c, F.col("ActionGeo_CountryCode") == F.col("_c"), "left")
              .join(a, F.col("_actor") == F.col("_a"), "left")
              .join(r, F.col("_root") == F.col("_r"), "left"))
    known = F.col("_c_ok").isNotNull() & F.col("_a_ok").isNotNull() & F.col("_r_ok").isNotNull()
    reason = F.coalesce(F.col("reason"), F.when(~known, "unknown_code"), F.lit("kept"))
    return joined.select(*[F.col(n) for n in projected.columns if n != "reason"],
                         reason.alias("reason"))


def rejected_rows(reasons: DataFrame) -> DataFrame:
    """The rejected rows of :func:`rejection_reasons`, with the raw fields the
    rules read and the reason."""
    return reasons.filter(F.col("reason") != "kept").select(
        "GLOBALEVENTID", "period", *[c for c in _USED if c != "GLOBALEVENTID"], "reason")


__all__ = ["REJECT_REASONS", "category_profile", "category_profile_rows", "chosen_actor", "decode_codes",
           "first_failed_rule", "keep_if", "parse_measures", "prepare", "rejected_rows",
           "rejection_reasons", "with_periods"]
