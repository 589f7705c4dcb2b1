"""Removal of repeated passages against looking up every window, on small made-up rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from eventpulse.llm import repeated_passages
from eventpulse.llm.repeated_passages import run_hashes, without_repeated_passages


def by_every_window(documents, window):
    first = {}
    split = [(doc, (text or "").encode().split()) for doc, text in documents]
    for doc, words in split:
        for at in range(len(words) - window + 1):
            if doc is not None:
                run = tuple(words[at:at + window])
                first[run] = min(doc, first.get(run, doc))
    for doc, words in split:
        gone = {at + i for at in range(len(words) - window + 1) for i in range(window) if doc is not None and first[tuple(words[at:at + window])] < doc}
        yield str(doc), len(words), len(gone), b" ".join(word for at, word in enumerate(words) if at not in gone).decode()


def made_up_rows():
    draw = random.Random(11)
    words = ["".join(draw.choices("abcDé字", k=draw.randint(1, 6))) for _ in range(500)]
    passages = [draw.choices(words, k=k) for k in (4, 12, 13, 14, 30, 80, 300)]
    texts = [None, "", " ", "a", "a " * 13, "a " * 14, "a " * 200, "a b " * 60, "A " * 40, "x" * 9000, "a\tb\n" * 30, "\x85a \xa0b"]
    for _ in range(150):
        text = []
        for _ in range(draw.randint(1, 4)):
            passage = list(draw.choice(passages))
            if draw.random() < 0.3:
                passage[draw.randrange(len(passage))] = "changed"
            text += draw.choices(words, k=draw.randint(0, 30)) + passage[draw.choice([0, 0, 3]):]
        texts.append(draw.choice([" ", "  ", "\n"]).join(text))
    rows = list(enumerate(texts + texts[50:80]))
    draw.shuffle(rows)
    return rows + rows[:5] + [(None, texts[70]), (None, texts[-1]), (3, texts[60]), (90, texts[61]), (10**9, " ".join(t or "" for t in texts))]


@pytest.mark.parametrize("window", [13, 4])
def test_removed_words_equal_those_of_every_window(spark, monkeypatch, window):
    documents = made_up_rows()
    table = spark.createDataFrame(documents, "doc_id long, text string").withColumn("n_words", repeated_passages.F.lit("not read"))
    expected = sorted(by_every_window(documents, window))
    for bits in (1 << 28, 1 << 15):  # a bitmap that is too small lets more through
        monkeypatch.setattr(repeated_passages, "MOST_BITS", bits)
        found = without_repeated_passages(table.repartition(4), window=window)
        assert sorted((str(r.id), r.n_words, r.n_removed, r.kept_text) for r in found.collect()) == expected


def test_hashes_of_runs_tell_them_apart():
    values = np.array([1, 2, 3, 1, 2, 3, 2, 1, 3, 1, 2, 3], np.uint64)
    for size in range(1, 8):
        hashes = run_hashes(values, size).tolist()
        runs = [tuple(values[at:at + size].tolist()) for at in range(len(values) - size + 1)]
        assert len(hashes) == len(runs)
        assert len(set(zip(runs, hashes))) == len(set(runs)) == len(set(hashes))


def test_empty_table_gives_no_rows(spark):
    assert without_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).isEmpty()
