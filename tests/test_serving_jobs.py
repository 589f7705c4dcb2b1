"""Store-loading jobs against independent versions: feed lines parsed in plain
Python, and store merges done with dictionaries."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from eventpulse.operators import clean, store, summary
from eventpulse.plans import country, export, ingest
from eventpulse.sources.schema import EVENT_COLUMNS, EVENT_SCHEMA
from eventpulse.sources.tables import Dimensions, read_served


def python_parsed_lines(data_dir: str, prefix: str, min_fields: int = 52):
    """Feed lines decoded and split by Python: the independent parser."""
    rows = []
    for r in pq.read_table(os.path.join(data_dir, "event_lines.parquet")).to_pylist():
        if not r["file_name"].startswith(prefix):
            continue
        text = r["line"].decode("utf-8", "replace")
        if text.endswith("\r"):
            text = text[:-1]
        fields = text.split("\t")
        if text == "" or len(fields) < min_fields:
            continue
        rows.append(tuple((fields + [None] * 58)[:58]))
    return rows


def packed_dict(df):
    return {(r.grain, r.country, r.date): dict(r.events) for r in df.collect()}


def served_dict(spark, data_dir):
    return packed_dict(read_served(spark, data_dir))


def packed_for(spark, events, dims, grains):
    rows = clean.category_profile_rows(events, dims, grains)
    return packed_dict(summary.pack(summary.rank_categories(summary.category_stats(rows))))


def test_packed_categories_stand_in_order_of_rank(spark, small_dir):
    packed = country.packed_summaries(spark, small_dir).select(F.map_entries("events").alias("entries"))
    for row in packed.collect():
        ranked = [(-entry.value["Mentions"], entry.key) for entry in row.entries[:-1]]
        assert ranked == sorted(ranked) and row.entries[-1].key == "event_count"


def test_converted_table_gives_the_summaries_of_its_lines(spark, small_dir):
    converted = ingest.events_tsv_to_parquet(spark, small_dir)
    assert converted.columns == list(EVENT_COLUMNS)
    dims = Dimensions.load(spark, small_dir)
    python = spark.createDataFrame(python_parsed_lines(small_dir, ""), EVENT_SCHEMA)
    assert packed_for(spark, converted, dims, ["daily"]) == packed_for(spark, python, dims,
                                                                        ["daily"])


def test_export_lines_match_python_formatting(spark, small_dir):
    got = sorted(r.line for r in export.export_delimited(spark, small_dir).collect())

    def text(v):
        return "" if v is None else repr(v) if isinstance(v, float) else str(v)
    want = sorted("\t".join(text(v) for v in r)
                  for r in country.category_stats_all(spark, small_dir).collect())
    assert got == want


def test_quarantine_holds_exactly_the_rejected_rows(spark, small_dir, tmp_path):
    target = str(tmp_path / "rejected")
    counts = {r.reason: r.rows
              for r in country.validate_events_with_reasons(spark, small_dir,
                                                           quarantine_dir=target).collect()}
    written = spark.read.parquet(target)
    per_reason = {r.reason: r["count"] for r in written.groupBy("reason").count().collect()}
    assert per_reason == {k: v for k, v in counts.items() if k != "kept"}
    assert "GLOBALEVENTID" in written.columns and "period" in written.columns


def test_missed_keys_are_read_as_lookups_read_them(spark):
    asked = [("X", "Daily", "+20160101"), ("X", "daily", " 20160101"), ("X", " daily", "20160101"), ("X", "yearly", "2016"), ("x", "yearly", "2016"),
             (None, "yearly", "2016"), ("X", None, "2016"), ("X", "yearly", None), ("X", "yearly", "99999999999"), ("X", "yearly", "2016.0")]
    requests = spark.createDataFrame([(i, None, *row) for i, row in enumerate(asked)], "request_id long, received_at timestamp, country string, period string, date string")
    stored = spark.createDataFrame([("yearly", "X", 2016)], "grain string, country string, date int")
    assert {tuple(r) for r in store.missed_keys(requests, stored).collect()} == {("daily", "X", 20160101, 2), ("yearly", "x", 2016, 1)}
