"""The serving store: keyed upsert, unpacking, JSON, lookups and audits.
Stored summaries here are made up for the test."""

from __future__ import annotations

import pytest

import json

from pyspark.sql import functions as F
from eventpulse.operators import store
from eventpulse.sources.schema import SERVED_SCHEMA


def served(spark, rows):
    return spark.createDataFrame(
        [(g, c, d, e, None) for g, c, d, e in rows], SERVED_SCHEMA)


def entry(mentions, score, tone):
    return {"Mentions": float(mentions), "avg_score": score, "avg_tone": tone}


def test_upsert_replaces_touched_keys_whole_and_is_idempotent(spark, tmp_path):
    old = served(spark, [
        ("daily", "A", 20170101, {"x:y": entry(1, 1.0, 1.0), "event_count": {"total": 1.0}}),
        ("daily", "B", 20170101, {"p:q": entry(2, 1.0, 1.0), "r:s": entry(3, -1.0, 0.0),
                                  "event_count": {"total": 5.0}}),
        ("monthly", "B", 201701, {"event_count": {"total": 9.0}}),
    ])
    new = served(spark, [
        ("daily", "B", 20170101, {"p:q": entry(7, 2.0, 2.0), "event_count": {"total": 7.0}}),
        ("daily", "C", 20170102, {"u:v": entry(4, 0.0, 0.0), "event_count": {"total": 4.0}}),
    ]).drop("written_at")
    target = store.SummaryStore(spark, str(tmp_path / "store")).initialize(old)
    target.upsert(new, str(tmp_path / "staging1"))
    first = {(r.grain, r.country, r.date): dict(r.events) for r in target.read().collect()}
    target.upsert(new, str(tmp_path / "staging2"))
    second = {(r.grain, r.country, r.date): dict(r.events) for r in target.read().collect()}
    assert first == second
    assert set(first) == {("daily", "A", 20170101), ("daily", "B", 20170101),
                          ("monthly", "B", 201701), ("daily", "C", 20170102)}
    assert set(first[("daily", "B", 20170101)]) == {"p:q", "event_count"}
    assert first[("monthly", "B", 201701)] == {"event_count": {"total": 9.0}}


def test_unpack_json_and_audit(spark):
    df = served(spark, [
        ("daily", "Cote d'Ivoire", 20170101,
         {"It's \"q\":ÉTÉ": entry(3, -1.5, 0.25), "event_count": {"total": 2.0}}),
        ("yearly", "B", 2017, {"a:b": {"Mentions": 1.0}}),
        ("monthly", "C", 201701, {"event_count": {"total": 0.0}}),
    ])
    unpacked = {(r.country, r.category, r.mentions, r.avg_score, r.total)
                for r in store.unpack(df).collect()}
    assert unpacked == {("Cote d'Ivoire", "It's \"q\":ÉTÉ", 3.0, -1.5, 2.0),
                        ("B", "a:b", 1.0, None, None)}
    rendered = {r.country: r.json for r in store.render_json(df).collect()}
    assert rendered["C"] == "{}"
    assert json.loads(rendered["Cote d'Ivoire"]) == {"It's \"q\":ÉTÉ": entry(3, -1.5, 0.25)}
    back = store.parse_json(store.render_json(df)).withColumn("orig", F.lit(None))
    assert {r.country: dict(r.events) for r in back.collect()}["B"] == {"a:b": {"Mentions": 1.0}}
    audit = {r.country: r for r in store.audit(df).collect()}
    assert audit["Cote d'Ivoire"].faulty and audit["Cote d'Ivoire"].sum_mentions == 3.0
    assert audit["B"].faulty and audit["B"].incomplete == 1 and not audit["B"].has_total
    assert not audit["C"].faulty and audit["C"].categories == 0


def test_lookup_answers_and_outcomes(spark):
    df = served(spark, [("daily", "A", 20170101, {"x:y": entry(1, -2.0, 1.0),
                                                    "event_count": {"total": 1.0}}),
                        ("monthly", "A", 201701, {"event_count": {"total": 0.0}})])
    requests = spark.createDataFrame([
        (1, "A", "Daily", " 20170101"), (2, "A", "weekly", "20170101"), (3, "A", "daily", "abc"),
        (4, "Z", "daily", "20170101"), (5, "A", "monthly", "201701"), (6, None, "daily", "20170101"),
        (7, "A", " daily", "20170101")],
        "request_id long, country string, period string, date string").withColumn(
        "received_at", F.timestamp_seconds(F.lit(86400 * 3 + 3600)))
    answers = {r.request_id: (r.status, r.category, r.stability)
               for r in store.answer(requests, df).collect()}
    assert answers == {1: ("found", "x:y", "danger"), 2: ("missing", None, None),
                       3: ("missing", None, None), 4: ("missing", None, None),
                       5: ("found", None, None), 6: ("missing", None, None),
                       7: ("missing", None, None)}
    report = {(str(r.day), r.outcome): r.requests for r in store.miss_report(requests, df).collect()}
    assert report == {("1970-01-04", "found"): 2, ("1970-01-04", "bad_period"): 2,
                      ("1970-01-04", "bad_date"): 1, ("1970-01-04", "no_row"): 2}


def test_point_lookup_reads_one_partition(spark, tmp_path):
    old = served(spark, [
        ("daily", "A", 20170101, {"x:y": entry(1, -2.0, 1.0), "event_count": {"total": 1.0}}),
        ("monthly", "A", 201701, {"u:v": entry(3, 2.0, 0.0), "event_count": {"total": 3.0}}),
    ])
    target = store.SummaryStore(spark, str(tmp_path / "store")).initialize(old)
    assert [tuple(r)[:3] for r in target.find("A", "Daily", " 20170101").collect()] == [("daily", "A", 20170101)]
    text = target.find("A", "monthly", "201701")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(grain" in text and "(year#" in text


def test_lookup_reads_what_a_caller_types(spark):
    events = {"x:y": entry(1, -2.0, 1.0), "event_count": {"total": 1.0}}
    df = served(spark, [("daily", "A", 20170101, events), ("yearly", "É ", 2017, events), ("daily", "A", 0, events)])

    def found(*key):
        return [(*row[:3], dict(row.events)) for row in store.find_summary(df, *key).collect()]

    assert found("A", "DAILY", "\t+20170101\u00a0") == [("daily", "A", 20170101, events)]
    assert found("É ", "Yearly", "2017") == [("yearly", "É ", 2017, events)]
    assert found("A", "daily", "-0") == [("daily", "A", 0, events)]
    for key in [(None, "daily", "20170101"), ("A", None, "20170101"), ("A", "daily", None), ("a", "daily", "20170101"), ("A", " daily", "20170101"),
                ("A", "weekly", "20170101"), ("A", "daily", "abc"), ("A", "daily", ""), ("A", "daily", "+-5"), ("A", "daily", "²"),
                ("A", "daily", "9" * 11), ("A", "daily", "9" * 5000), ("É", "yearly", "2017")]:
        assert found(*key) == []


def test_a_date_too_large_for_the_store_finds_no_row(spark):
    df = served(spark, [("daily", "A", 0, {"x:y": entry(1, 1.0, 1.0)})])
    requests = spark.createDataFrame([(1, "A", "daily", "99999999999"), (2, "A", "daily", "0")],
                                     "request_id long, country string, period string, date string").withColumn("received_at", F.timestamp_seconds(F.lit(0)))
    assert {r.request_id: r.status for r in store.answer(requests, df).collect()} == {1: "missing", 2: "found"}
    assert {r.outcome: r.requests for r in store.miss_report(requests, df).collect()} == {"no_row": 1, "found": 1}


def test_lookups_against_the_partitioned_store_match_the_table_answers(spark, small_dir, tmp_path):
    from eventpulse.sources.tables import read_requests, read_served
    path = str(tmp_path / "store")
    store.SummaryStore(spark, path).initialize(read_served(spark, small_dir))
    requests = read_requests(spark, small_dir)
    got = store.answer_from_store(requests, path)
    want = store.answer(requests, read_served(spark, small_dir))
    assert sorted(got.collect()) == sorted(want.collect())
