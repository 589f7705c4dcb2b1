"""Laws the summaries obey, checked on the sf0.001 tables and on small
hand-built inputs."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from eventpulse.operators import clean, summary
from eventpulse.plans import country, stats
from eventpulse.sources.tables import Dimensions, read_events


def test_kept_plus_rejected_is_input(spark, small_dir):
    events = read_events(spark, small_dir)
    reasons = country.validate_events_with_reasons(spark, small_dir)
    counts = {r.reason: r.rows for r in reasons.collect()}
    assert sum(counts.values()) == events.count()
    assert counts["kept"] == country.clean_events_category_profile(spark, small_dir).count()


def test_top_ten_is_the_head_of_the_full_ranking(spark, small_dir):
    full = country.ranked_categories_all(spark, small_dir)
    top = country.country_summary_daily(spark, small_dir)
    assert sorted(full.filter("rank <= 10").collect()) == sorted(top.collect())
    per_day = top.groupBy("country", "date").agg(F.sum("mentions").alias("s"),
                                                 F.max("total_mentions").alias("t"),
                                                 F.count(F.lit(1)).alias("n"))
    assert per_day.filter("s > t or n > 10").count() == 0


def test_cut_keeps_ten_and_breaks_ties_by_label(spark):
    mentions = [12, 11, 10, 9, 8, 7, 6, 5, 4, 3, 3, 1]
    labels = [f"c{i:02d}" for i in range(len(mentions))]
    labels[9], labels[10] = "b-tie", "a-tie"
    stats_df = spark.createDataFrame(
        [("daily", "X", 1, label, m) for label, m in zip(labels, mentions)],
        "grain string, country string, date int, category string, mentions long")
    top = summary.rank_categories(stats_df).collect()
    assert len(top) == 10 and sum(r.mentions for r in top) == 75
    assert {r.total_mentions for r in top} == {79}
    assert "a-tie" in {r.category for r in top} and "b-tie" not in {r.category for r in top}


def test_summaries_do_not_depend_on_partitioning(spark, small_dir):
    dims = Dimensions.load(spark, small_dir)
    events = read_events(spark, small_dir)
    a = clean.category_profile_rows(events, dims)
    b = clean.category_profile_rows(events.repartition(7, "SQLDATE"), dims)
    def run(rows):
        return sorted(summary.rank_categories(summary.category_stats(rows)).collect())

    assert run(a) == run(b)


def test_grains_together_equal_grains_apart(spark, small_dir):
    together = country.country_summary_all_grains(spark, small_dir)
    for grain in ("daily", "monthly", "yearly"):
        apart = country.country_summary(spark, small_dir, grain)
        assert sorted(together.filter(F.col("grain") == grain).drop("grain").collect()) == \
            sorted(apart.collect())


def test_unpack_inverts_pack(spark, small_dir):
    from eventpulse.operators import store
    packed = country.country_summary_packed_daily(spark, small_dir).withColumn(
        "grain", F.lit("daily"))
    unpacked = {(r.country, r.date, r.category, r.mentions, r.avg_score, r.avg_tone, r.total)
                for r in store.unpack(packed).collect()}
    direct = {(r.country, r.date, r.category, float(r.mentions), r.avg_score, r.avg_tone,
               float(r.total_mentions))
              for r in country.country_summary_daily(spark, small_dir).collect()}
    assert unpacked == direct


def test_nearest_rank_percentiles_of_1_to_100(spark):
    values = spark.createDataFrame([("g", v) for v in range(1, 101)], "g string, v long")
    got = {r.p: r.v for r in country.nearest_rank_percentiles(values, "g", "v", (0, 7, 50, 100))
           .collect()}
    assert got == {0: 1, 7: 7, 50: 50, 100: 100}


def test_nearest_rank_percentiles_match_brute_force(spark):
    rng = random.Random(7)
    data = [(f"g{rng.randint(0, 3)}", rng.randint(-20, 20)) for _ in range(500)]
    ps = (0, 1, 7, 25, 33, 50, 99, 100)
    got = {(r.g, r.p): r.v for r in country.nearest_rank_percentiles(
        spark.createDataFrame(data, "g string, v long"), "g", "v", ps).collect()}
    for g in {g for g, _ in data}:
        vals = sorted(v for gg, v in data if gg == g)
        for p in ps:
            assert got[(g, p)] == vals[max(1, math.ceil(p * len(vals) / 100)) - 1]


def test_approximate_percentiles_stay_within_one_percent_of_rank(spark, small_dir):
    exact = {(r.country, r.p): r for r in country.nearest_rank_percentile(spark, small_dir).collect()}
    tones = {}
    for r in country.clean_events_category_profile(spark, small_dir).select("country", "tone").collect():
        tones.setdefault(r.country, []).append(r.tone)
    for r in stats.approx_tone_percentiles(spark, small_dir).collect():
        vals = sorted(tones[r.country])
        n = len(vals)
        assert r.n == exact[(r.country, r.p)].n == n
        want = max(1, math.ceil(r.p * n / 100))
        ranks = [i + 1 for i, v in enumerate(vals) if v == r.tone]
        assert ranks and min(abs(k - want) for k in ranks) <= max(1, 0.01 * n)


def test_approximate_distinct_actors_within_five_percent(spark, small_dir):
    approx = {(r.country, r.month): r.distinct_actors
              for r in stats.approx_distinct_actors(spark, small_dir).collect()}
    events = read_events(spark, small_dir)
    geo = spark.read.parquet(f"{small_dir}/geo_countries.parquet")
    exact = (events.join(geo, events.ActionGeo_CountryCode == geo.code)
             .groupBy(F.col("label").alias("country"), F.col("MonthYear").alias("month"))
             .agg(F.countDistinct(F.when(F.trim("Actor1Name") != "", F.col("Actor1Name"))).alias("d")))
    for r in exact.collect():
        assert abs(approx[(r.country, r.month)] - r.d) <= max(1, 0.05 * r.d)


def test_collected_categories_match_the_statistics(spark, small_dir):
    from eventpulse.plans import steps
    collected = {(r.country, r.date): [tuple(c) for c in r.categories]
                 for r in steps.collect_categories(spark, small_dir).collect()}
    stats_rows = country.category_stats_all(spark, small_dir).collect()
    expected = {}
    for r in stats_rows:
        expected.setdefault((r.country, r.date), []).append(
            (r.category, r.mentions, r.avg_score, r.avg_tone))
    assert collected == {k: sorted(v) for k, v in expected.items()}
    totals = {(r.country, r.date): r.total_mentions
              for r in steps.period_totals(spark, small_dir).collect()}
    assert totals == {k: sum(m for _, m, _, _ in v) for k, v in expected.items()}


def test_metric_maps_and_preview_follow_the_packed_summary(spark, small_dir):
    from eventpulse.plans import steps
    packed = {(r.country, r.date): dict(r.events)
              for r in country.country_summary_packed_daily(spark, small_dir).collect()}
    nested = {(r.country, r.date): dict(r.events)
              for r in steps.nested_metrics_map(spark, small_dir).collect()}
    assert nested == {k: {c: m for c, m in v.items() if c != "event_count"}
                      for k, v in packed.items()}
    top = {(r.country, r.date): dict(r.metrics)
           for r in steps.top_metrics_map(spark, small_dir).collect()}
    assert top == {k: {c: {"avg_score": m["avg_score"], "avg_tone": m["avg_tone"]}
                       for c, m in v.items()} for k, v in nested.items()}
    first = steps.preview_summary(spark, small_dir).collect()
    assert len(first) == 1 and (first[0].country, first[0].date) == min(packed)


def test_rollups_over_one_cached_cleaning_equal_the_single_rollups(spark, small_dir):
    from eventpulse.plans import actor
    rollups = actor.actor_rollups(spark, small_dir)
    assert sorted(rollups["daily"].collect()) == sorted(actor.actor_rollup_daily(spark, small_dir).collect())
    assert sorted(rollups["yearly"].collect()) == sorted(actor.actor_rollup_yearly(spark, small_dir).collect())
