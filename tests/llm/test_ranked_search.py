"""Ranked search against scoring every document, on small made-up rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from eventpulse.llm import ranked_search
from eventpulse.llm.ranked_search import ranked_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]+", lambda m: m[0].lower(), term) for term in TERM.findall(text or "")]


def all_scores(documents, items, k):
    counts = [(doc, Counter(terms(text))) for doc, text in documents]
    filled, total = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    holders = Counter(term for _, c in counts for term in c)
    for item, text in items:
        scored = []
        for doc, count in counts:
            m = 10 + 90 * sum(count.values()) * filled // total
            score = sum(math.floor(1000 * math.log((2 * filled + 2) / (2 * holders[t] + 1))) * (10**9 * count[t] // (1000 * count[t] + 8 * m))
                        for t in set(terms(text)) if t in count)
            if score > 0:
                scored.append((-score, doc))
        for rank, (score, doc) in enumerate(sorted(scored)[:k], 1):
            yield item, rank, doc, -score


def made_up_rows(count):
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdé", k=draw.randint(1, 4))) for _ in range(300)]
    texts = [" ".join(words[min(int(draw.expovariate(0.02)), 299)] for _ in range(draw.randint(1, 60))) for _ in range(count)]
    odd = [None, "", " \n", "---", "ÉA ÉA", "x" * 5000, texts[0], texts[0].upper(), "  ".join(texts[:200])]
    return list(enumerate(odd + texts + texts[:40] * 5))


def test_highest_scores_equal_those_of_all_documents(spark, monkeypatch):
    documents = made_up_rows(1500)
    items = [(1, documents[20][1]), (2, "A, b. É"), (3, None), (4, "unheard-of words"), (5, documents[400][1] + " " + documents[900][1])]
    table = spark.createDataFrame(documents, "doc_id long, text string").withColumn("score", ranked_search.F.lit("kept out"))
    for entries, short in ((1 << 19, 128), (3000, 4)):
        monkeypatch.setattr(ranked_search, "BLOCK_ENTRIES", entries)
        monkeypatch.setattr(ranked_search, "SHORT_RANGE", short)
        found = ranked_documents(table.repartition(3), spark.createDataFrame(items, "item_id int, text string"), k=10)
        assert sorted(map(tuple, found.collect())) == list(all_scores(documents, items, 10))


def test_items_are_searched_in_passes(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", 20)
    documents = made_up_rows(50)
    items = [(i, text) for i, (_, text) in enumerate(documents[12:18])]
    found = ranked_documents(spark.createDataFrame(documents, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), k=3)
    assert sorted(map(tuple, found.collect())) == list(all_scores(documents, items, 3))


def test_empty_tables_give_no_rows(spark):
    documents, items = "doc_id long, text string", "item_id long, text string"
    assert ranked_documents(spark.createDataFrame([], documents), spark.createDataFrame([(1, "a")], items)).isEmpty()
    assert ranked_documents(spark.createDataFrame([(1, "a")], documents), spark.createDataFrame([], items)).isEmpty()
    assert ranked_documents(spark.createDataFrame([(1, None), (None, "a")], documents), spark.createDataFrame([(1, "a")], items)).isEmpty()
