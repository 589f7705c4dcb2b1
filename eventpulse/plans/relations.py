"""How sources and countries compare: the tone of news sources on the same
events, the way countries treat each other, and what tends to follow."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventpulse.functions.text import parse_finite_double, parse_int
from eventpulse.operators import clean
from eventpulse.operators.decode import ACTOR_ATTRIBUTES, decode_attributes
from eventpulse.operators.quality import is_valid_date, parse_date
from eventpulse.sources.tables import Dimensions, read_dimension, read_events, read_table


def source_host(url: Column) -> Column:
    """The host of a URL in lower case without ``www.``, NULL if it has none."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/:?#]*)", 1)
    return F.nullif(F.regexp_replace(F.lower(host), r"^www\.", ""), F.lit(""))


def tone_gaps(rows: DataFrame) -> DataFrame:
    """How far each source's tone lies from that of others in the same place and time.

    ``rows`` holds ``source, country, date, tone_cents``. The mean of all other
    sources comes from sums: those of the country and day less the source's own.
    So no row meets another, and a hot country-day costs one row for each source."""
    sums = rows.groupBy("country", "date", "source").agg(F.count("*").alias("n"), F.sum("tone_cents").alias("tone"))
    day = Window.partitionBy("country", "date")
    others = sums.select("*", (F.sum("n").over(day) - F.col("n")).alias("other_n"), (F.sum("tone").over(day) - F.col("tone")).alias("other_tone"))
    gap = F.when(F.col("other_n") > 0, F.col("tone") - F.col("n") * F.col("other_tone") / F.col("other_n"))
    compared = F.coalesce(F.sum(F.when(F.col("other_n") > 0, F.col("n"))), F.lit(0))
    return others.groupBy("source").agg(
        F.sum("n").alias("events"), (F.sum("tone") / F.sum("n") / 100).alias("avg_tone"), compared.alias("compared"),
        F.when(compared > 0, F.sum(gap) / F.nullif(compared, F.lit(0)) / 100).alias("tone_gap"))


def source_tone_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which news sources report more darkly or brightly than others on the same
    country and day."""
    rows = clean.category_profile_rows(read_events(spark, data_dir), Dimensions.load(spark, data_dir), ["daily"], carried=["SOURCEURL"])
    return tone_gaps(rows.withColumn("source", source_host(F.col("SOURCEURL"))).where("source is not null"))


def pair_relations(events: DataFrame, codes: DataFrame) -> DataFrame:
    """Per month and directed pair of actor countries: cooperation, conflict and
    mean score, and the mean score of the opposite direction.

    After the aggregate, the two directions of a pair are neighbours in a window
    of two rows at most, so each sees exactly the other's mean."""
    kept = ["MonthYear", "QuadClass", "NumArticles", "GoldsteinScale"]
    named = decode_attributes(events.where(is_valid_date("MonthYear", "yyyyMM")), codes, attributes=ACTOR_ATTRIBUTES[:1], keep=kept)
    quad = F.col("QuadClass")
    sums = (named.where("a1_country <> a2_country")
            .groupBy(F.col("MonthYear").alias("month"), F.col("a1_country").alias("actor"), F.col("a2_country").alias("target"))
            .agg(F.count("*").alias("events"), F.count_if(quad.isin("1", "2")).alias("cooperation"), F.count_if(quad.isin("3", "4")).alias("conflict"),
                 F.coalesce(F.sum(parse_int("NumArticles", "long")), F.lit(0)).alias("articles"), F.avg(parse_finite_double("GoldsteinScale")).alias("avg_score")))
    pair = Window.partitionBy("month", F.least("actor", "target"), F.greatest("actor", "target")).orderBy("actor")
    return sums.withColumn("returned_score", F.coalesce(F.lag("avg_score").over(pair), F.lead("avg_score").over(pair)))


def country_pair_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """How countries treat each other, month by month, and what they get back."""
    return pair_relations(read_events(spark, data_dir), read_table(spark, data_dir, "actor_code_tables"))


def followed_actions(rows: DataFrame, days: int = 30) -> DataFrame:
    """How often each action between two countries is followed by every other kind
    within ``days`` days, against the usual rate after any day with events.

    ``rows`` holds ``one, other, day, action``, ``day`` as a number. Rows first
    shrink to one for each pair and day, so a window of ``days`` days holds that
    many short lists at most. Days too close to the end to know what followed
    don't count. The final table of counts is bounded by the kinds of action."""
    pair = [F.least("one", "other").alias("a"), F.greatest("one", "other").alias("b")]
    dates = rows.groupBy(*pair, "day").agg(F.collect_set("action").alias("actions"))
    coming = Window.partitionBy("a", "b").orderBy("day").rangeBetween(1, days)
    last = rows.agg(F.max("day")).scalar()
    placed = dates.select("actions", (F.col("day") + days <= last).cast("long").alias("counted"),
                          F.array_distinct(F.flatten(F.collect_list("actions").over(coming))).alias("next"))
    # '' stands for any action, and for whatever followed.
    either = [F.concat(F.array(F.lit("")), name) for name in ("actions", "next")]
    counts = (placed.select("counted", "next", F.explode(either[0]).alias("action")).select("counted", "action", F.explode(either[1]).alias("next"))
              .groupBy("action", "next").agg(F.sum("counted").alias("n")))
    after = counts.groupBy("action").agg(F.map_from_entries(F.collect_list(F.struct("next", "n"))).alias("after"))
    everything = Window.partitionBy()  # one row for each kind of action
    known = after.select("*", F.first(F.when(F.col("action") == "", F.col("after")), ignorenulls=True).over(everything).alias("usual"),
                         F.collect_set(F.nullif(F.col("action"), F.lit(""))).over(everything).alias("all"))
    times = F.col("after")[""]
    rates = (known.where((F.col("action") != "") & (times > 0)).select("action", "after", "usual", times.alias("times"), F.explode("all").alias("next_action"))
             .select("action", "next_action", "times", F.coalesce(F.try_element_at("after", F.col("next_action")), F.lit(0)).alias("followed"),
                     (F.coalesce(F.try_element_at("usual", F.col("next_action")), F.lit(0)) / F.col("usual")[""]).alias("usual_rate")))
    rate = F.col("followed") / F.col("times")
    return rates.select("action", "next_action", "times", "followed", rate.alias("rate"), "usual_rate",
                        (rate / F.nullif(F.col("usual_rate"), F.lit(0.0))).alias("lift"))


def escalation_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """What tends to follow what between two countries, whoever acts."""
    named = decode_attributes(read_events(spark, data_dir), read_table(spark, data_dir, "actor_code_tables"),
                              attributes=ACTOR_ATTRIBUTES[:1], keep=["SQLDATE", "EventRootCode"])
    actions = read_dimension(spark, data_dir, "root_actions").select(F.col("code").alias("root"), F.col("label").alias("action"))
    rows = named.where("a1_country <> a2_country").withColumn("root", F.concat(F.lit("C"), F.col("EventRootCode"))).join(actions, "root")
    return followed_actions(rows.select(F.col("a1_country").alias("one"), F.col("a2_country").alias("other"),
                                        F.unix_date(parse_date("SQLDATE")).alias("day"), "action").where("day is not null"))
