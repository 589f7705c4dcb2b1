"""The filter audit against applying the filters one by one, on small made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

from eventpulse.llm import filter_audit
from eventpulse.llm.filter_audit import TextTrie, filter_failures, interaction_report


def fails(documents, doc, text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    found = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
             "D": re.search(r"[#$%&*|]", text) is not None,
             "E": doc is not None and any(other is not None and other < doc and (same or "") == text for other, same, _ in documents)}
    return {name for name, failed in found.items() if failed}


def apply_filters(documents, labels):
    """Every order, filter by filter, as the definition says."""
    failed = [(part or "", fails(documents, doc, text), labels.get(doc, (0, 0))) for doc, text, part in documents]
    counts, shapley = {}, Counter()
    for order in permutations("ABCDE"):
        for part in {part for part, _, _ in failed}:
            rows = [(f, marks) for p, f, marks in failed if p == part]
            for step, name in enumerate(order, 1):
                gone = [(f, marks) for f, marks in rows if name in f and not f & set(order[:step - 1])]
                counts[part, "".join(order), step] = [
                    sum(not f & set(order[:step]) for f, _ in rows), len(gone), sum(name in f and bool(f & set(order[:step - 1])) for f, _ in rows),
                    sum(f == {name} for f, _ in rows), sum(good for _, (good, _) in gone), sum(bad for _, (_, bad) in gone)]
                shapley[part, name] += len(gone)
    return {(*key, *row, shapley[key[0], key[1][key[2] - 1]]) for key, row in counts.items()}


def made_up_rows():
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdefé", k=draw.randint(2, 8))) for _ in range(400)]
    texts = [None, "", " ", "a", "ab", "abc", "abd", "x" * 20_000, "x" * 19_999 + "y", "É" * 300]
    for _ in range(60):
        text = " ".join(draw.choices(words[:draw.choice([60, 400])], k=draw.choice([20, 199, 200, 300])))
        texts.append(draw.choice([text, text, text.title(), text + " 5 $", texts[-1]]))
    rows = [(i, text, draw.choice(["web", "web", "news", None])) for i, text in enumerate(texts + texts[:30] + ["abc"] * 100)]
    draw.shuffle(rows)
    return rows + rows[:5] + [(None, "abc", "web"), (None, None, None)]


def test_report_equals_filters_applied_in_turn(spark, monkeypatch):
    documents = made_up_rows()
    labels = {i: (i % 3 == 0, i % 5 == 0) for i in range(0, 150, 2)}
    table = spark.createDataFrame(documents, "doc_id long, text string, source string").withColumn("failed", filter_audit.F.lit("not read"))
    marks = spark.createDataFrame([(i, int(good), int(bad)) for i, (good, bad) in labels.items()] * 2, "doc_id long, quality int, toxic int")
    for limit in (64, 16 << 20):
        monkeypatch.setattr(filter_audit, "RANGE_BYTES", limit)
        found = interaction_report(filter_failures(table.repartition(4)), marks).collect()
        assert len(found) == 3 * 600
        assert set(map(tuple, found)) == apply_filters(documents, labels)


def test_trie_holds_the_smallest_id_of_each_text():
    draw = random.Random(8)
    texts = [bytes(draw.choices(b"ab", k=draw.randint(0, 9))) for _ in range(2000)]
    trie = TextTrie()
    ends = [trie.insert(text, name) for name, text in enumerate(texts)]
    assert [end[2] for end in ends] == [texts.index(text) for text in texts]


def test_empty_table_gives_no_rows(spark):
    documents = spark.createDataFrame([], "doc_id long, text string, source string")
    assert interaction_report(filter_failures(documents), spark.createDataFrame([], "doc_id long, quality int, toxic int")).isEmpty()
