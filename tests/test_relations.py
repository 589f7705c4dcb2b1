"""Tone gaps, relations between countries and planned capacity against
plain-Python versions, on made-up rows."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from eventpulse.plans.relations import followed_actions, pair_relations, source_host, tone_gaps
from eventpulse.plans.stats import plan_capacity
from tests.helpers import events


def test_hosts_of_urls(spark):
    urls = {"https://www.News.example/a:b": "news.example", "HTTP://a.b:80/": "a.b", "ftp://x?y": "x", "x://www.www.a#": "www.a", "a://b://c": "b",
            "no scheme": None, "://": None, "http:///path": None, "http://www.": None, None: None, "\n://é.Example": "é.example"}
    rows = spark.createDataFrame([(url,) for url in urls], "url string").select("url", source_host(F.col("url")).alias("host"))
    assert {r.url: r.host for r in rows.collect()} == urls


def mean(values):
    return sum(values) / len(values)


def test_tone_gap_compares_with_all_other_sources(spark):
    draw = random.Random(2)
    rows = [(draw.choice("abcd"), draw.choice("XY"), draw.randint(1, 4), float(draw.randint(-900, 900))) for _ in range(200)] + [("alone", "Z", 1, 5.0)] * 2
    schema, gaps = "source string, country string, date int, tone_cents double", []
    for shift in (0, 250):
        moved = [(*row[:3], row[3] + shift) for row in rows]
        found = {r.source: r for r in tone_gaps(spark.createDataFrame(moved, schema)).collect()}
        for source, row in found.items():
            own = [r for r in moved if r[0] == source]
            others = {key: [r[3] for r in moved if r[1:3] == key and r[0] != source] for key in {r[1:3] for r in own}}
            compared = [r[3] - mean(others[r[1:3]]) for r in own if others[r[1:3]]]
            assert (row.events, row.compared) == (len(own), len(compared))
            assert row.avg_tone == pytest.approx(mean([r[3] for r in own]) / 100)
            assert row.tone_gap == (pytest.approx(mean(compared) / 100) if compared else None)
        gaps.append([found[source].tone_gap for source in "abcd"])
    assert gaps[0] == pytest.approx(gaps[1])


def test_relations_show_both_directions(spark):
    draw = random.Random(6)
    codes = [("country", "AAA", "Alpha"), ("country", "AAA", "Alphaland"), ("country", "BBB", "Beta"), ("country", "CCC", "Gamma"), ("type", "AAA", "x")]
    names = {"AAA": "Alpha", "BBB": "Beta", "CCC": "Gamma"}
    rows = [{"Actor1CountryCode": draw.choice([*names, "ZZZ", None]), "Actor2CountryCode": draw.choice([*names, ""]), "MonthYear": draw.choice(["201701", "201713", "201702", None]),
             "QuadClass": draw.choice(["1", "2", "3", "4", "5", " 1", None]), "NumArticles": draw.choice(["3", " 4", "x", ""]), "GoldsteinScale": draw.choice(["1.5", "-2 ", "nan", ""])}
            for _ in range(600)]
    groups = defaultdict(list)
    for row in rows:
        a, b = names.get(row["Actor1CountryCode"]), names.get(row["Actor2CountryCode"])
        if a and b and a != b and row["MonthYear"] in ("201701", "201702"):
            groups[row["MonthYear"], a, b].append(row)
    found = pair_relations(events(spark, rows), spark.createDataFrame(codes, "kind string, code string, label string")).collect()
    scores = {tuple(r[:3]): r.avg_score for r in found}
    assert set(scores) == set(groups)
    for r in found:
        own = groups[tuple(r[:3])]
        known = [float(row["GoldsteinScale"]) for row in own if row["GoldsteinScale"] in ("1.5", "-2 ")]
        assert tuple(r)[3:7] == (len(own), sum(row["QuadClass"] in ("1", "2") for row in own), sum(row["QuadClass"] in ("3", "4") for row in own),
                                 sum(int(row["NumArticles"]) for row in own if row["NumArticles"] in ("3", " 4")))
        assert r.avg_score == (pytest.approx(mean(known)) if known else None)
        assert r.returned_score == scores.get((r.month, r.target, r.actor))


@pytest.mark.parametrize("percentile", [95, 100, 1, 50])
def test_planned_capacity_knows_earlier_weeks_only(spark, percentile):
    draw, start = random.Random(percentile), datetime(1969, 12, 20, 22, 30, tzinfo=timezone.utc)
    times = [start + timedelta(hours=int(draw.expovariate(0.002)) % 1200, minutes=draw.randint(0, 59)) for _ in range(2000)] + [start]
    hours = defaultdict(int)
    for time in times:
        hours[math.floor(time.timestamp() / 3600)] += 1
    first, last = min(hours), max(hours)
    expected = {}
    for hour in range(first, last + 169):
        earlier = sorted(hours[h] for h in range(hour - 168, first - 1, -168) if h <= last)
        if earlier:
            planned = earlier[max(1, math.ceil(percentile * len(earlier) / 100)) - 1]
            expected[hour] = (len(earlier), planned, *((hours[hour], max(0, hours[hour] - planned)) if hour <= last else (None, None)))
    table = spark.createDataFrame([(time,) for time in times] + [(None,)], "received_at timestamp")
    found = plan_capacity(table, percentile).select(F.unix_seconds("hour_start"), "weeks", "planned", "requests", "shortfall").collect()
    assert {r[0] // 3600: tuple(r)[1:] for r in found} == expected


def test_followed_actions_equal_those_counted_day_by_day(spark):
    draw = random.Random(3)
    rows = [(*draw.sample("ABC", 2), draw.randint(0, 200), draw.choice(["talk", "talk", "aid", "fight"])) for _ in range(60)]
    rows += [("A", "B", 201, "late"), *rows[:9], *[(b, a, *rest) for a, b, *rest in rows[:9]]]
    days = defaultdict(set)
    for a, b, day, action in rows:
        days[min(a, b), max(a, b), day].add(action)
    counted = {key: {action for other, actions in days.items() if other[:2] == key[:2] and 1 <= other[2] - key[2] <= 30 for action in actions}
               for key in days if key[2] + 30 <= 201}
    expected = {}
    for action in ("talk", "aid", "fight"):
        own = [key for key in counted if action in days[key]]
        for after in ("talk", "aid", "fight", "late"):
            followed, usual = sum(after in counted[key] for key in own), sum(after in names for names in counted.values()) / len(counted)
            expected[action, after] = (len(own), followed, followed / len(own), usual, followed / len(own) / usual if usual else None)
    found = followed_actions(spark.createDataFrame(rows, "one string, other string, day int, action string")).collect()
    assert len(found) == len(expected)
    for r in found:
        assert tuple(r)[2:] == pytest.approx(expected[r.action, r.next_action])
    assert followed_actions(spark.createDataFrame([], "one string, other string, day int, action string")).isEmpty()
