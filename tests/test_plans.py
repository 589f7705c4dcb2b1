"""Physical plans: the summary stays in the JVM, broadcasts its dictionaries,
shuffles at most twice and reads only the columns it needs."""

from __future__ import annotations

import re

from eventpulse.plans import actor, country, ingest, quality


def plan_of(df) -> str:
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", previous)


def test_daily_summary_plan(spark, small_dir):
    plan = plan_of(country.country_summary_daily(spark, small_dir))
    assert "EvalPython" not in plan
    assert plan.count("BroadcastHashJoin") == 3
    assert len(re.findall(r"Exchange hashpartitioning", plan)) <= 2
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    event_scan = max(schemas, key=len)
    assert {c.split(":")[0] for c in event_scan.split(",")} == {
        "SQLDATE", "Actor1Type1Code", "Actor2Type1Code", "EventRootCode", "GoldsteinScale",
        "NumArticles", "AvgTone", "ActionGeo_CountryCode"}


def test_actor_profile_pushes_empty_checks_into_the_scan(spark, small_dir):
    plan = plan_of(actor.actor_rollup_daily(spark, small_dir))
    assert "IsNotNull(NumArticles)" in plan and "Not(EqualTo(NumArticles,))" in plan


def test_prefix_scan_pushes_the_prefix(spark, small_dir):
    plan = plan_of(ingest.scan_raw_by_prefix(spark, small_dir, "2016"))
    assert "StringStartsWith(file_name,2016)" in plan


def test_packed_summaries_repeat_rows_for_their_grains_after_both_shuffles(spark, small_dir):
    plan = plan_of(country.packed_summaries(spark, small_dir))
    shuffles = [m.start() for m in re.finditer("Exchange hashpartitioning", plan)]
    assert len(shuffles) == 2
    assert plan.index("Generate explode(filter(array(struct(grain") < shuffles[0]  # a plan is read from its end


def test_duplicate_audit_shuffles_no_whole_rows(spark, small_dir):
    keys = re.findall(r"keys=\[([^\]]*)\]", plan_of(quality.duplicate_event_audit(spark, small_dir)))
    assert keys and not any("SOURCEURL" in k for k in keys)
