"""Jobs over the code tables against versions in plain Python."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from eventpulse.plans import quality, steps


@pytest.fixture(scope="module")
def rows_of(small_dir):
    return lambda name: pq.read_table(os.path.join(small_dir, f"{name}.parquet")).to_pylist()


def test_dictionaries_in_one_table(spark, small_dir, rows_of):
    expected = Counter((name, r["code"], r["label"]) for name in ("geo_countries", "actor_types", "root_actions") for r in rows_of(name))
    assert Counter(map(tuple, steps.core_dimensions(spark, small_dir).collect())) == expected


def test_code_tables_keep_the_smallest_value_of_a_code(spark, small_dir, rows_of):
    values = defaultdict(set)
    for r in rows_of("actor_code_tables"):
        values[r["kind"], r["code"]].add(r["label"])
    for name, value in (("cameo_codes", "description"), ("cameo_scores", "goldstein")):
        for r in rows_of(name):
            values[name, r["cameo_code"]].add(str(r[value]))
    found = steps.scan_code_table(spark, small_dir).collect()
    assert {tuple(r)[:2]: r.value for r in found} == {key: min(of) for key, of in values.items()} and len(found) == len(values)


def test_event_codes_are_described_row_by_row(spark, small_dir, rows_of):
    names = {r["cameo_code"]: r["description"] for r in rows_of("cameo_codes")}
    scores = {r["cameo_code"]: r["goldstein"] for r in rows_of("cameo_scores")}
    expected = Counter((r["GLOBALEVENTID"], *[names.get(r[column]) for column in ("EventCode", "EventBaseCode", "EventRootCode")], scores.get(r["EventCode"]))
                       for r in rows_of("news_events"))
    assert Counter(map(tuple, quality.decode_event_codes(spark, small_dir).collect())) == expected


def test_reported_and_nominal_scores_by_year_and_action(spark, small_dir, rows_of):
    names = {r["cameo_code"]: r["description"] for r in rows_of("cameo_codes")}
    scores = {r["cameo_code"]: float(r["goldstein"]) for r in rows_of("cameo_scores")}
    groups = defaultdict(list)
    for r in rows_of("news_events"):
        groups[r["Year"], r["EventRootCode"]].append(r)

    def mean(values):
        return pytest.approx(sum(values) / len(values)) if values else None

    found = quality.event_code_rollup(spark, small_dir).collect()
    assert len(found) == len(groups)
    for row in found:
        own = groups[row.year, row.root_code]
        articles = [r["NumArticles"].strip() for r in own if r["NumArticles"]]
        reported = [r["GoldsteinScale"].strip() for r in own if r["GoldsteinScale"]]
        assert (row.root_desc, row.events) == (names.get(row.root_code), len(own))
        assert row.articles == sum(int(text) for text in articles if re.fullmatch("[+-]?[0-9]+", text))
        assert row.avg_reported == mean([float(text) for text in reported if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text)])
        assert row.avg_nominal == mean([scores[r["EventCode"]] for r in own if r["EventCode"] in scores])


def test_unknown_codes_are_counted_as_stored(spark, small_dir, rows_of):
    known = {"ActionGeo_CountryCode": {r["code"] for r in rows_of("geo_countries")}, "EventRootCode": {r["code"][1:] for r in rows_of("root_actions")},
             "EventCode": {r["cameo_code"] for r in rows_of("cameo_codes")}}
    known["Actor1Type1Code"] = known["Actor2Type1Code"] = {r["code"] for r in rows_of("actor_types")}
    expected = Counter((column, r[column]) for r in rows_of("news_events") for column, codes in known.items()
                       if r[column] and r[column].strip() and r[column] not in codes)
    assert {tuple(r)[:2]: r[2] for r in quality.unknown_code_audit(spark, small_dir).collect()} == dict(expected)
