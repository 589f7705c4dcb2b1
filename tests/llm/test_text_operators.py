"""The text operators against brute force, the tokenizers' libraries and held-out labels, on small made-up rows."""

from __future__ import annotations

import os
import random
import tempfile
import time
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventpulse.llm import text_quality, toxicity
from eventpulse.llm.batches import with_columns_from_text
from eventpulse.llm.components import connected_components
from eventpulse.llm.decontamination import contaminated_documents
from eventpulse.llm.near_duplicates import near_duplicate_components, rarest_shingles
from eventpulse.llm.piece_codec import decode_ids, encode_texts, with_round_trips
from eventpulse.llm.revisits import resolve_revisits
from eventpulse.llm.token_counts import with_token_counts
from eventpulse.llm.url_filters import judge_urls
from eventpulse.llm.vector_search import largest_products, scaled_vectors
from eventpulse.session import SHUFFLE_CLEANUP_CONF, shuffles_freed, work_root

ODD_TEXTS = [None, "", " ", "\n", "a", "Hello,  World!\n\n", "▁mark ▁", "naïve 字 😀 é", "<|endoftext|> it's", "x" * 3000, "tab\there\x00"]


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def random_words(seed: int, count: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghij", k=draw.randint(3, 9))) for _ in range(count)]


def test_columns_from_text_move_each_text_once(spark):
    """A second copy of every text would double the memory of a task."""
    rows = spark.createDataFrame([(1, None), (2, "naïve")], "id int, text string")
    added = T.StructType([T.StructField("size", T.LongType())])
    found = with_columns_from_text(rows, "text", added, lambda texts: [pc.binary_length(texts).cast("int64")])
    assert found.collect() == [(1, None, 0), (2, "naïve", 6)]
    moved = found._jdf.queryExecution().optimizedPlan().children().head().output().size()
    assert moved == 2


def test_token_counts_equal_the_librarys(spark):
    from tokenizers import Tokenizer
    path = vocabulary("word_bpe_49k.json")
    rows = with_token_counts(spark.createDataFrame(list(enumerate(ODD_TEXTS)), "id int, text string"), "text", path).collect()
    library = Tokenizer.from_file(path)
    assert {r.id: r.n_tokens for r in rows} == {
        i: len(library.encode(text or "", add_special_tokens=False)) for i, text in enumerate(ODD_TEXTS)}


def test_ids_and_decoded_texts_equal_the_librarys(spark):
    import sentencepiece
    path = vocabulary("piece_bpe_32k.model")
    coded = encode_texts(spark.createDataFrame(list(enumerate(ODD_TEXTS)), "id int, text string"), "text", path)
    rows = decode_ids(coded, "token_ids", path).collect()
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    for row in rows:
        ids = library.encode(ODD_TEXTS[row.id] or "", add_bos=True, add_eos=True)
        assert (row.token_ids, row.decoded_text) == (ids, library.decode(ids))


def test_round_trip_digests_are_those_of_the_librarys_ids_and_texts(spark):
    import sentencepiece
    path = vocabulary("piece_bpe_32k.model")
    table = spark.createDataFrame([(i, text, "replaced") for i, text in enumerate(ODD_TEXTS)], "id int, text string, n_tokens string")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    for row in with_round_trips(table, "text", path).collect():
        ids = library.encode(ODD_TEXTS[row.id] or "", add_bos=True, add_eos=True)
        assert (row.n_tokens, row.ids_sha256, row.decoded_sha256) == (
            len(ids), sha256(np.array(ids, "<u4").tobytes()).hexdigest(), sha256(library.decode(ids).encode()).hexdigest())


def test_components_name_the_smallest_id(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, 50), (100, 101), (7, 7)]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(1, 41)} | {50: 50, 100: 50, 101: 50}


def test_near_duplicates_equal_those_of_all_pairs(spark):
    draw, texts = random.Random(1), [None, "", "one", "One", "one two"]
    for base in range(12):
        words = random_words(base, 60)
        for _ in range(8):
            copy = list(words)
            for place in draw.sample(range(60), draw.randint(0, 5)):
                copy[place] = draw.choice(words)
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    name = list(range(len(sets)))
    for _ in sets:
        for a, first in enumerate(sets):
            for b, second in enumerate(sets[:a]):
                if first and second and 100 * len(first & second) >= 85 * len(first | second):
                    name[a] = name[b] = min(name[a], name[b])
        if len(name) == len(sets) and all(name[name[i]] == name[i] for i in name):
            break
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = near_duplicate_components(table, size=3, percent=85).collect()
    assert {r.id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        i: (len(s), name[i], name[i] == i) for i, s in enumerate(sets)}


def test_copies_with_too_many_edits_are_not_compared(spark):
    """Made-up sets: twenty copies of one set that each lost a fifth of it, and two that are alike."""
    sets = [(i, [*range(80), *range(1000 * (i + 1), 1000 * (i + 1) + 20)]) for i in range(20)]
    sets += [(i, [*range(97), *range(1000 * (i + 1), 1000 * (i + 1) + 3)]) for i in (20, 21)]
    table = spark.createDataFrame(sets, "id long, evidence array<long>")
    sketches = table.select("id", F.struct(F.lit(100).cast("long").alias("n_shingles"), F.lit(1).alias("place")).alias("sketch"))
    found = rarest_shingles(table, sketches, 85).collect()
    assert {r.id for r in found} == {20, 21} and {r.size for r in found} == {2}
    assert min(r.sketch.place for r in found) == 4


def test_shuffle_files_go_when_their_query_has_ended(spark):
    root = Path(spark.sparkContext.getConf().get("spark.local.dir", tempfile.gettempdir()))

    def left_by_query() -> set[Path]:
        before = set(root.glob("blockmgr-*/*/shuffle_*.data"))
        spark.range(1000).groupBy(F.col("id") % 7).count().checkpoint()
        return set(root.glob("blockmgr-*/*/shuffle_*.data")) - before

    work_root(spark)
    setting = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    assert left_by_query()
    with shuffles_freed(spark):
        left = left_by_query()
        for _ in range(50):
            if not any(path.exists() for path in left):
                break
            time.sleep(0.1)
    assert not any(path.exists() for path in left)
    assert spark.conf.get(SHUFFLE_CLEANUP_CONF) == setting


def test_edited_benchmark_items_are_found(spark):
    item, other = random_words(5, 40), random_words(6, 300)
    edited = [word if i % 9 else "changed" for i, word in enumerate(item)]
    rows = [(1, " ".join(other[:100] + item + other[100:])), (2, " ".join(other[:50] + edited)), (3, " ".join(other)), (4, None), (5, "")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(9, " ".join(item)), (8, "too short"), (7, None)], "item_id long, text string")
    found = {(r.id, r.item_id): r.score for r in contaminated_documents(documents, benchmark).collect()}
    assert set(found) == {(1, 9), (2, 9)} and found[1, 9] == 1.0 > found[2, 9]
    assert contaminated_documents(documents, benchmark.limit(0)).count() == 0


def test_edited_items_are_found_beside_exact_copies(spark):
    item = random_words(5, 40)
    edited = [word if i % 6 else "changed" for i, word in enumerate(item)]
    rows = [(i, " ".join(item)) for i in range(5)] + [(5, " ".join(random_words(6, 50) + edited))]
    benchmark = spark.createDataFrame([(9, " ".join(item))], "item_id long, text string")
    found = {r.id: r.score for r in contaminated_documents(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()}
    assert set(found) == set(range(6)) and found[5] < 1


def test_top_products_equal_brute_force(spark):
    draw = np.random.default_rng(2)
    vectors = draw.integers(-3, 4, (300, 5)) / 2
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)] + [(900, None), (901, [1.0, None, 0.0, 0.0, 0.0]), (902, [float("nan")] * 5)]
    table = scaled_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    found = largest_products(table, table.where("vec_id % 50 = 0"), k=10, block_vectors=64, block_queries=2).collect()
    whole = np.floor(1024 * vectors).astype(int)
    for query in range(0, 300, 50):
        scores = whole @ whole[query]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != query][:10]
        assert [(r.vec_id, r.score) for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == query] == [(i, scores[i]) for i in best]


def test_stated_rules_come_before_mined_ones(spark):
    labelled = [(f"http://ads.shop{i}.net/buy/{i}", True) for i in range(20)] + [(f"http://news.site{i}.net/read/{i}", False) for i in range(60)]
    urls = ["http://A.example.org/es/1", "http://example.org/en/12", "http://example.org/fr", "http://notexample.org/es/1",
            "http://x.com/de/?q", "http://ads.new.net/buy/7", "http://news.new.net/read/7", "no url", None]
    pages = spark.createDataFrame(list(enumerate(urls)), "id int, url string")
    found = {r.id: (r.rule, r.verdict) for r in judge_urls(pages, "url", spark.createDataFrame(labelled, "url string, unwanted boolean")).collect()}
    assert found == {0: ("example.org/es/", "block"), 1: ("example.org/en/1", "block"), 2: ("org/", "allow"), 3: ("org/", "allow"),
                     4: ("com/de/", "block"), 5: (None, "block"), 6: (None, "allow"), 7: (None, "allow"), 8: (None, "allow")}


def test_revisits_take_the_latest_earlier_response(spark):
    rows = [(1, "response", "http://A.org:80/x", "2020-01-01 00:00:00", {"ETag": '"1"', "Content-Type": "text/html"}, "old"),
            (2, "response", "http://a.org/x#top", "2020-01-02 00:00:00", {"ETag": '"2"', "Content-Type": "text/html"}, "new"),
            (3, "revisit", "http://a.org/x", "2020-01-02 00:30:00", {"etag": 'W/"2"', "Content-Type": "none", "Date": "now"}, None),
            (4, "revisit", "http://a.org/x", "2020-01-01 12:00:00", {"etag": '"9"'}, None),
            (5, "revisit", "http://a.org/x", "2019-01-01 00:00:00", None, None), (6, "revisit", None, None, None, None)]
    table = spark.createDataFrame(rows, "record_id long, record_type string, url string, captured_at string, headers map<string,string>, body string")
    found = {r.record_id: r for r in resolve_revisits(table.withColumn("captured_at", table.captured_at.cast("timestamp"))).collect()}
    assert {i: (r.outcome, r.body) for i, r in found.items()} == {3: ("resolved", "new"), 4: ("changed", None), 5: ("missing", None), 6: ("missing", None)}
    assert found[3].headers == {"etag": 'W/"2"', "content-type": "text/html", "date": "now"}


def test_toxicity_of_held_out_documents():
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    documents, labels = (pq.read_table(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    rows = documents.filter(pc.equal(documents["lang"], "en")).join(labels, "doc_id", join_type="inner").sort_by("doc_id").to_pylist()
    rows = [r for r in rows if r["toxic"]] + [r for r in rows if not r["toxic"]][:600]
    texts, found = [r["text"] or "" for r in rows], np.array([r["toxic"] for r in rows], np.float32)
    held_out = np.arange(len(rows)) % 4 == 1
    model = toxicity.calibrated(pa.array(texts).filter(pa.array(~held_out)), found[~held_out])
    said = toxicity.score_texts(model, pa.array(texts).filter(pa.array(held_out))) >= toxicity.THRESHOLD
    assert said[found[held_out] == 1].mean() >= 0.85 and said[found[held_out] == 0].mean() <= 0.05
    assert 0 <= toxicity.score_texts(model, pa.array([""]))[0] <= 1


def test_quality_of_unseen_texts():
    """Made-up texts, every second one shouted."""
    labels = np.arange(240) % 2
    texts = [" ".join(random_words(i, 80)) for i in range(240)]
    whole = [text if good else text.upper() for text, good in zip(texts, labels)]
    model = text_quality.train([text_quality.chunks(text.encode()) for text in whole[:180]], labels[:180].astype(np.float32))
    scores = text_quality.score_texts(model, [text.encode() for text in [*whole[180:], ""]])
    assert ((scores[:-1] >= text_quality.THRESHOLD) == labels[180:]).mean() >= 0.95 and 0 <= scores[-1] <= 1


def test_texts_without_spaces_are_scored_to_their_end():
    model = toxicity.new_model(np.random.default_rng(3))
    text = "".join(random.Random(11).choices([chr(0x4E00 + i) for i in range(300)], k=900))
    for place in (5, 400, 899):
        changed = text[:place] + "\u5e00" + text[place + 1:]
        rows = [toxicity.in_pieces(toxicity.word_hashes(pa.array([t]))) for t in (text, changed)]
        runs = [toxicity.word_features(words) for words in rows]
        vectors = [toxicity.inputs(model | {"words": model["words"] * 0}, own, of)[number] for own, of, number in runs]
        assert 1 <= (vectors[0] != vectors[1]).any(axis=1).sum() <= 2  # the pieces that hold the place


def test_every_run_of_a_word_is_read_once():
    for length in (1, 3, 4, 32, 33, 61, 62, 500):
        words = toxicity.in_pieces(toxicity.word_hashes(pa.array(["ab " + "x" * length])))
        assert words.first.tolist() == [0, len(words.begin)]
        starts = [i for a, b in zip(words.begin[1:], words.end[1:]) for i in range(a, max(a + 1, b - toxicity.RUN + 1))]
        assert starts == list(range(3, 3 + max(1, length - toxicity.RUN + 1)))


def test_classifiers_without_labels_score_all_texts_alike(spark):
    documents = spark.createDataFrame([(1, "some text", "x"), (2, None, "y"), (3, "", None)], "doc_id long, text string, score string")
    labels = spark.createDataFrame([], "doc_id long, label int")
    for scored in (toxicity.with_toxicity(documents, toxicity.fit(documents, labels)),
                   text_quality.with_quality(documents, text_quality.fit(documents, labels))):
        scores = [row.score for row in scored.collect()]
        assert len(scores) == 3 and len(set(scores)) == 1 and 0 <= scores[0] <= 1
