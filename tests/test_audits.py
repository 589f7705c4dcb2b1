"""Audits and code-table decoding on small hand-built rows (made up for the test)."""

from __future__ import annotations

from eventpulse.operators import decode, quality
from tests.helpers import dims, events


def test_short_and_invalid_dates(spark):
    df = events(spark, [{"GLOBALEVENTID": str(i), "SQLDATE": d, "DATEADDED": d}
                        for i, d in enumerate(["20180805", "20180230", "2018085", None,
                                               " 2018080", "20181301"])])
    short = {r.column_name: r.short_rows
             for r in quality.short_fields(df, [("SQLDATE", 8)]).collect()}
    assert short == {"SQLDATE": 2}
    invalid = {r.column_name: (r.rows, r.invalid_rows)
               for r in quality.invalid_dates(df, [("SQLDATE", "yyyyMMdd")]).collect()}
    assert invalid == {"SQLDATE": (6, 5)}


def test_blank_fields_are_named_in_parameter_order(spark):
    df = events(spark, [{"GLOBALEVENTID": "1", "SQLDATE": " ", "NumArticles": None,
                         "AvgTone": "　", "ActionGeo_CountryCode": "US",
                         "Actor1Type1Code": "GOV", "EventRootCode": "01",
                         "GoldsteinScale": "1.0"}])
    row = quality.blank_fields(df).first()
    assert row.any_blank and row.blank_columns == ["SQLDATE", "NumArticles", "AvgTone"]


def test_codes_listed_twice_take_one_label_and_keep_the_row_count(spark):
    codes = spark.createDataFrame(
        [("ethnic", "bod", "Zeta"), ("ethnic", "bod", "Alpha"), ("ethnic", "BOD", "Upper"),
         ("country", "USA", "States")], "kind string, code string, label string")
    df = events(spark, [{"GLOBALEVENTID": "1", "Actor1EthnicCode": "bod",
                         "Actor1CountryCode": "USA"},
                        {"GLOBALEVENTID": "2", "Actor1EthnicCode": "BOD", "Actor2EthnicCode": "x"},
                        {"GLOBALEVENTID": "3"}])
    out = {r.event_id: r for r in decode.decode_attributes(df, codes).collect()}
    assert len(out) == 3
    assert out["1"].a1_ethnic == "Alpha" and out["1"].a1_country == "States"
    assert out["2"].a1_ethnic == "Upper" and out["2"].a2_ethnic is None
    assert out["3"].a1_ethnic is None
    dedup = {(r.kind, r.code): (r.label, r.listed) for r in decode.dedup_code_table(codes).collect()}
    assert dedup[("ethnic", "bod")] == ("Alpha", 2)


def test_duplicate_versions_compare_null_and_empty_apart(spark):
    df = events(spark, [{"GLOBALEVENTID": "9", "NumArticles": "1"},
                        {"GLOBALEVENTID": "9", "NumArticles": "1"},
                        {"GLOBALEVENTID": "9", "NumArticles": None},
                        {"GLOBALEVENTID": "8"}])
    got = {r.event_id: (r.copies, r.versions) for r in quality.duplicate_events(df).collect()}
    assert got == {"9": (3, 2)}


def test_versions_tell_apart_what_reads_alike_when_joined(spark):
    df = events(spark, [{"GLOBALEVENTID": "1", "Actor1Code": "ab", "Actor1Name": "c"},
                        {"GLOBALEVENTID": "1", "Actor1Code": "a", "Actor1Name": "bc"},
                        {"GLOBALEVENTID": "2", "Actor1Code": "x", "Actor1Name": None},
                        {"GLOBALEVENTID": "2", "Actor1Code": None, "Actor1Name": "x"},
                        {"GLOBALEVENTID": "3", "Actor1Code": "1|2", "Actor1Name": ""},
                        {"GLOBALEVENTID": "3", "Actor1Code": "1|2", "Actor1Name": ""},
                        {"GLOBALEVENTID": None, "SOURCEURL": ""},
                        {"GLOBALEVENTID": None, "SOURCEURL": None}])
    got = {r.event_id: (r.copies, r.versions) for r in quality.duplicate_events(df).collect()}
    assert got == {"1": (2, 2), "2": (2, 2), "3": (2, 1), None: (2, 2)}


def test_forecast_reproduces_an_exact_weekly_pattern(spark):
    from datetime import datetime, timedelta, timezone
    from eventpulse.plans.stats import forecast_hourly_load
    start = datetime(2024, 1, 1, tzinfo=timezone.utc)  # a Monday

    def load(t):
        return (t.weekday() + 1) * (t.hour % 3)
    rows, rid = [], 0
    for h in range(8 * 168):
        t = start + timedelta(hours=h)
        for _ in range(load(t)):
            rows.append((rid, t + timedelta(minutes=7)))
            rid += 1
    requests = spark.createDataFrame(rows, "request_id long, received_at timestamp")
    got = forecast_hourly_load(requests).collect()
    assert len(got) == 168
    for r in got:
        t = r.hour_start.replace(tzinfo=timezone.utc) if r.hour_start.tzinfo is None else r.hour_start
        assert r.weekday == t.astimezone(timezone.utc).weekday() + 1
        expected = load(t.astimezone(timezone.utc))
        assert abs(r.expected_requests - expected) < 1e-9, (t, r.expected_requests, expected)


def test_unknown_places_get_the_name_that_most_of_their_events_give(spark):
    rows = [("QQ", "Town, Region, Newland", "3"), ("QQ", "Newland ", " 4"), ("QQ", "Oldland", "x"), ("QQ", "Town, ", "1"), ("QQ", None, None),
            ("us", "A, Croatia", ""), ("us", "Atoll", "2"), ("ZZ", " ", "5"), ("US", "Nowhere", "9"), (" ", "Nowhere", "9"), (None, "Nowhere", "9")]
    table = events(spark, [dict(zip(("ActionGeo_CountryCode", "ActionGeo_FullName", "NumArticles"), row)) for row in rows])
    found = quality.missing_countries(table, dims(spark).countries).collect()
    assert {tuple(r) for r in found} == {("QQ", 5, 8, "Newland", 2 / 3, None), ("us", 2, 2, "Atoll", 0.5, None), ("ZZ", 1, 5, None, None, None)}
    named = quality.missing_countries(table.where("ActionGeo_FullName = 'A, Croatia'"), dims(spark).countries).first()
    assert tuple(named) == ("us", 1, 0, "Croatia", 1.0, "HR")
