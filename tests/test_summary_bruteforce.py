"""The daily country summary against a plain-Python computation of the same
rules, on random events (made up for the test) that mix valid and odd values."""

from __future__ import annotations

import random
import re
from decimal import ROUND_HALF_UP, Decimal

from eventpulse.operators import clean, summary
from tests.helpers import ACTOR_TYPES, COUNTRIES, ROOT_ACTIONS, dims, events

WS = " \t　"
COUNTRY_CODES = [c for c, _ in COUNTRIES] + ["ZZ", "us", " US", "", None]
ACTOR_CODES = [c for c, _ in ACTOR_TYPES] + ["MOD", " ", "", None, "gov"]
ROOTS = [c[1:] for c, _ in ROOT_ACTIONS] + ["1", " 14", "99", "", None, "--"]
DAYS = ["20180805", "20180806", " 20180807", "2018-08-05", "", None, "+20180808"]
ARTICLES = ["1", "2", "7", "10", " 12", "+3", "3.7", "n/a", "1e2", "", None, "0", "-2"]
SCORES = ["1.0", "-10", "2.675", "-2.675", "0.125", "3.5", "1e1", ".5", "5.", "n/a", "", None,
          "-0.004", "7.255"]


def strip(s):
    return s.strip(WS)


def as_int(s):
    t = strip(s or "")
    return int(t) if re.fullmatch(r"[+-]?[0-9]+", t) else None


def as_cents(s):
    t = strip(s or "")
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return None
    return int(Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) * 100)


def half_away(total, n):
    return float((Decimal(total) / Decimal(n)).quantize(Decimal(1), rounding=ROUND_HALF_UP)) / 100


def brute_force(rows):
    countries, actors, roots = dict(COUNTRIES), dict(ACTOR_TYPES), dict(ROOT_ACTIONS)
    groups = {}
    for r in rows:
        cc, a1, a2, root = (r["ActionGeo_CountryCode"], r["Actor1Type1Code"],
                            r["Actor2Type1Code"], r["EventRootCode"])
        if any(strip(x or "") == "" for x in (cc, r["SQLDATE"], root, r["NumArticles"],
                                              r["GoldsteinScale"], r["AvgTone"])):
            continue
        if strip(a1 or "") == "" and strip(a2 or "") == "":
            continue
        day, articles = as_int(r["SQLDATE"]), as_int(r["NumArticles"])
        score, tone = as_cents(r["GoldsteinScale"]), as_cents(r["AvgTone"])
        if None in (day, articles, score, tone):
            continue
        actor = (a2 or "") if (a1 or "") == "" else a1
        if cc not in countries or actor not in actors or ("C" + root) not in roots:
            continue
        key = (countries[cc], day, f"{actors[actor]}:{roots['C' + root]}")
        g = groups.setdefault(key, [0, 0, 0, 0])
        g[0] += articles
        g[1] += score
        g[2] += tone
        g[3] += 1
    periods = {}
    for (country, day, category), (m, s, t, n) in groups.items():
        periods.setdefault((country, day), []).append(
            (category, m, half_away(s, n), half_away(t, n)))
    out = set()
    for (country, day), cats in periods.items():
        total = sum(c[1] for c in cats)
        ranked = sorted(cats, key=lambda c: (-c[1], c[0]))[:10]
        for rank, (category, m, sc, tn) in enumerate(ranked, 1):
            out.add((country, day, rank, category, m, sc, tn, total))
    return out


def test_daily_summary_matches_brute_force(spark):
    rng = random.Random(20180805)
    rows = []
    for i in range(3000):
        pick = rng.choice
        rows.append({"GLOBALEVENTID": str(i), "SQLDATE": pick(DAYS),
                     "ActionGeo_CountryCode": pick(COUNTRY_CODES),
                     "Actor1Type1Code": pick(ACTOR_CODES), "Actor2Type1Code": pick(ACTOR_CODES),
                     "EventRootCode": pick(ROOTS), "NumArticles": pick(ARTICLES),
                     "GoldsteinScale": pick(SCORES), "AvgTone": pick(SCORES)})
    profile = clean.category_profile_rows(events(spark, rows), dims(spark), ["daily"])
    ranked = summary.summary_columns(summary.rank_categories(summary.category_stats(profile)))
    got = {tuple(r) for r in ranked.collect()}
    want = brute_force(rows)
    assert len(want) > 50
    assert got == want


def py_truncate(s):
    if s is None or not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", s):
        return None
    v = int(Decimal(s).to_integral_value(rounding="ROUND_DOWN"))
    return v if -(2 ** 31) <= v < 2 ** 31 else None


def test_actor_rollup_matches_brute_force(spark):
    from eventpulse.operators import actor
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        pick = rng.choice
        rows.append({"GLOBALEVENTID": str(i), "SQLDATE": pick(DAYS),
                     "ActionGeo_CountryCode": pick(COUNTRY_CODES),
                     "Actor1Type1Code": pick(ACTOR_CODES), "EventRootCode": pick(ROOTS),
                     "NumArticles": pick(ARTICLES), "GoldsteinScale": pick(SCORES),
                     "AvgTone": pick(SCORES)})
    cleaned = actor.clean_actor_profile(events(spark, rows), dims(spark))
    got = {tuple(r) for r in actor.actor_rollup(
        actor.with_grain_dates(cleaned, ["daily"]), ("country", "date", "actor")).collect()}
    countries, actors = dict(COUNTRIES), dict(ACTOR_TYPES)
    groups = {}
    for r in rows:
        country = countries.get(r["ActionGeo_CountryCode"], "")
        label = actors.get(r["Actor1Type1Code"], "")
        if not country or not label or any(r[c] in (None, "") for c in
                                           ("NumArticles", "GoldsteinScale", "AvgTone")):
            continue
        g = groups.setdefault((country, py_truncate(r["SQLDATE"]), label), ([], [], []))
        for values, column in zip(g, ("NumArticles", "GoldsteinScale", "AvgTone")):
            values.append(py_truncate(r[column]))

    def mean(values):
        kept = [v for v in values if v is not None]
        if not kept:
            return None
        q = (Decimal(sum(kept)) / Decimal(len(kept))).quantize(Decimal(1), rounding=ROUND_HALF_UP)
        return float(q)
    want = set()
    for (country, day, label), (arts, gs, ts) in groups.items():
        kept = [a for a in arts if a is not None]
        want.add((country, day, label, sum(kept) if kept else None, mean(gs), mean(ts)))
    assert len(want) > 20
    assert got == want


def test_sums_made_before_the_fan_out_equal_sums_made_after_it(spark):
    """Also for events whose day, month and year disagree or can't be read."""
    rng = random.Random(5)
    rows = [{"GLOBALEVENTID": str(i), "ActionGeo_CountryCode": rng.choice(COUNTRY_CODES[:8]), "Actor1Type1Code": rng.choice(ACTOR_CODES),
             "Actor2Type1Code": "GOV", "EventRootCode": rng.choice(ROOTS[:6]), "NumArticles": rng.choice(ARTICLES[:6]),
             "GoldsteinScale": rng.choice(SCORES[:9]), "AvgTone": rng.choice(SCORES[:9]), "SQLDATE": rng.choice([*DAYS, "20171231", "-5", "0"]),
             "MonthYear": rng.choice(["201808", "+201808", "201712", "2018-08", "", None]), "Year": rng.choice(["2018", " 2018", "2017", "0", "x", None])}
            for i in range(600)]
    grains = ["daily", "monthly", "yearly"]
    df = events(spark, rows + rows[:50])
    keys = ["grain", "country", "date", "category"]
    after = summary.category_sums(clean.category_profile_rows(df, dims(spark), grains), keys)
    dealt = summary.fan_out_sums(clean.category_profile_rows(df, dims(spark), grains, fan_out=False), grains)
    before = summary.category_sums(dealt, [*keys, "year"]).drop("year")
    want = sorted(map(tuple, after.collect()))
    assert len({row[2] for row in want}) > 8 and sorted(map(tuple, before.collect())) == want
