"""Hand-worked cases where the category profile and the actor profile differ.

All rows are made up for the test and dated 20180805."""

from __future__ import annotations

from eventpulse.operators import actor, clean, summary
from tests.helpers import dims, events

DAY = "20180805"


def golden_rows():
    def row(country, a1, a2, root, articles, score, tone):
        return {"GLOBALEVENTID": "1", "SQLDATE": DAY, "MonthYear": DAY[:6], "Year": DAY[:4],
                "ActionGeo_CountryCode": country, "Actor1Type1Code": a1, "Actor2Type1Code": a2,
                "EventRootCode": root, "NumArticles": articles, "GoldsteinScale": score,
                "AvgTone": tone}
    return [
        row("US", "GOV", "", "01", "10", "1.0", "2.504"),     # kept
        row("US", "GOV", "MIL", "01", "5", "2.0", "-1.496"),  # actor 1 wins
        row("US", "", "MIL", "19", "7", "-10.0", "-6.9"),     # kept by fallback (category only)
        row("US", " ", "MIL", "19", "7", "-10.0", "-6.9"),    # a blank actor 1 never falls back
        row("US", "MOD", "GOV", "01", "7", "1.0", "1.0"),     # unknown actor 1
        row("US", "", "", "01", "7", "1.0", "1.0"),           # no actor
        row("", "GOV", "", "01", "7", "1.0", "1.0"),          # no country
        row("ZZ", "GOV", "", "01", "7", "1.0", "1.0"),        # unknown country
        row("US", "GOV", "", "1", "4", "3.9", "0.9"),         # unpadded root
        row("US", "GOV", "", "01", "3.7", "-3.9", "-0.9"),    # fractional articles
        row("US", "GOV", "", "01", "n/a", "5.0", "5.0"),      # junk articles
        row("US", "GOV", "", "01", "9", "", "1.0"),           # empty score
        row("HR", "COP", "", "14", "2", "-6.5", "-3.0"),      # two codes, one country name
        row("YI", "COP", "", "14", "4", "6.5", "-1.0"),
        row("IV", "BUS", "", "05", "1", "3.5", "0.125"),      # half rounds away from zero
    ]


def test_category_profile_summary(spark):
    rows = clean.category_profile_rows(events(spark, golden_rows()), dims(spark), ["daily"])
    ranked = summary.rank_categories(summary.category_stats(rows))
    got = {(r.country, r.rank, r.category, r.mentions, r.avg_score, r.avg_tone, r.total_mentions,
            r.stability)
           for r in ranked.withColumn("stability", summary.stability_class()).collect()}
    assert got == {
        ("United States", 1, "Government Policy:MAKE PUBLIC STATEMENT", 15, 1.5, 0.5, 22, "success"),
        ("United States", 2, "Military Operation:FIGHT", 7, -10.0, -6.9, 22, "danger"),
        ("Croatia", 1, "Police Force Involvement:PROTEST", 6, 0.0, -2.0, 6, "info"),
        ("Cote d'Ivoire", 1, "Business:DIPLOMATIC COOPERATION", 1, 3.5, 0.13, 1, "success"),
    }


def test_large_scores_are_kept_and_do_not_stop_the_job(spark):
    base = next(r for r in golden_rows() if r["Actor1Type1Code"] == "GOV")
    scores = {"US": ["9.9e15"] * 10, "UK": ["1e17", "1e300"], "GM": ["0.01", "12345678901.23"]}
    rows = [{**base, "ActionGeo_CountryCode": c, "GoldsteinScale": s} for c, all_of in scores.items() for s in all_of]
    profile = clean.category_profile_rows(events(spark, rows), dims(spark), ["daily"])
    got = {r.country: (r.events, r.avg_score) for r in summary.category_stats(profile).collect()}
    assert got == {"United States": (10, 9.9e15), "United Kingdom": (2, 5e299), "Germany": (2, 6172839450.62)}


def test_rejection_reasons_name_the_first_failed_rule(spark):
    reasons = clean.rejection_reasons(events(spark, golden_rows()), dims(spark))
    got = [r.reason for r in reasons.collect()]
    assert sorted(got) == sorted([
        "kept", "kept", "kept", "unknown_code", "unknown_code", "missing_actor",
        "missing_country", "unknown_code", "unknown_code", "bad_number", "bad_number",
        "missing_measure", "kept", "kept", "kept"])


def test_actor_profile_rollup(spark):
    cleaned = actor.clean_actor_profile(events(spark, golden_rows()), dims(spark))
    rollup = actor.actor_rollup(actor.with_grain_dates(cleaned, ["daily"]))
    got = {(r.country, r.date, r.actor, r.articles, r.goldstein, r.tone) for r in rollup.collect()}
    assert got == {
        ("United States", 20180805, "Government Policy", 22, 2.0, 1.0),
        ("Croatia", 20180805, "Police Force Involvement", 6, 0.0, -2.0),
        ("Cote d'Ivoire", 20180805, "Business", 1, 3.0, 0.0),
    }


def test_actor_profile_truncates_and_keeps_junk_as_null(spark):
    cleaned = actor.clean_actor_profile(events(spark, golden_rows()), dims(spark))
    us = set((r.articles, r.goldstein, r.tone) for r in cleaned.collect()
             if r.country == "United States")
    assert (3, -3, 0) in us and (None, 5, 5) in us and (4, 3, 0) in us
