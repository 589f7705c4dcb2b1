"""Remove passages that stand in an earlier document, word for word.

Runs of a fixed number of words are the edges of a De Bruijn graph of the corpus.
Edges that follow each other and have the same least run of a few words inside
form a path, so equal edges always lie in paths with equal keys. Keys that occur in one
document only are dropped first. A key with a single path has no branch: all
edges of the path stand in the same documents, so that the path is compacted to one
row and joined as such. Paths that branch, as at the ends of a copied passage,
are taken apart into edges once each, however many documents have them. Every
passage found is checked against the words at its place in the text before it
is removed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventpulse.llm.batches import slices_by_bytes
from eventpulse.llm.bitmaps import in_bitmap, slot_bitmap
from eventpulse.llm.word_hashes import PRIME, Words, mixed, word_hashes
from eventpulse.session import new_work_dir

#: Words of an edge, and of the runs of which the least is its key.
WINDOW, KEY_WORDS = 13, 5
#: Bits of a bitmap for each key in it, and the most in all (32 megabytes). Beyond
#: that, more rows pass that have no partner; the joins still decide.
BITS_FOR_KEY, MOST_BITS = 32, 1 << 28


def _joined(left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    """Hashes of runs from those of their first words and of their last ``size`` words."""
    return left[:len(right)] * np.uint64(pow(int(PRIME), size, 1 << 64)) + right


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` words from each place on."""
    power, part, total, length = 1, words, None, 0
    while power <= size:
        if size & power:
            total = part if total is None else _joined(part, total[power:], length)
            length += power
        part = _joined(part, part[power:], power)
        power *= 2
    return mixed(total)


def _least(values: np.ndarray, size: int) -> np.ndarray:
    """The least of ``size`` values from each place on."""
    reach = 1
    while reach * 2 <= size:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[:len(values) - size + reach], values[size - reach:]) if size > reach else values


class Paths:
    """The paths of some texts: the first edge of each, how many edges it has, and
    its key. ``edges`` holds a hash for each edge."""

    def __init__(self, words: Words, window: int):
        self.first = words.first
        total = len(words.hashes)
        if total < window:
            self.start = self.count = np.empty(0, np.int64)
            self.keys = self.edges = np.empty(0, np.uint64)
            return
        self.edges = run_hashes(words.hashes, window)
        inner = min(KEY_WORDS, window)
        keys = _least(run_hashes(words.hashes, inner), window - inner + 1)
        # An edge lies within one text.
        lengths = np.diff(words.first)
        ends = np.repeat(words.first[1:], lengths)[:len(keys)]
        inside = np.arange(len(keys)) + window <= ends
        new = np.ones(len(keys), bool)
        new[1:] = (keys[1:] != keys[:-1]) | ~inside[:-1]
        opens = np.flatnonzero(new)
        # No path is longer than its first and last edge cover.
        since = np.arange(len(keys)) - np.repeat(opens, np.diff([*opens, len(keys)]))
        self.start = np.flatnonzero((since % window == 0) & inside)
        closes = np.flatnonzero(inside & np.append(~inside[1:] | (since[1:] % window == 0), True))
        self.count = closes - self.start + 1
        self.keys = keys[self.start]

    def marks(self, start: np.ndarray, count: np.ndarray) -> np.ndarray:
        """A hash of all words of the runs of edges."""
        return mixed(self.edges[start] * PRIME + self.edges[start + count - 1] + count.astype(np.uint64))


def _slices(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[tuple[np.ndarray, Paths]]:
    for batch in chain.from_iterable(slices_by_bytes(whole, 1) for whole in batches):
        yield batch.column(0).to_numpy(), Paths(word_hashes(batch.column(1), fold_case=False), window)


def _longs(*columns: np.ndarray) -> list[pa.Array]:
    return [pa.array(column.view(np.int64)) for column in columns]


def shared_keys(texts: DataFrame, window: int) -> DataFrame:
    """``key`` of the paths that occur in more than one document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, paths in _slices(batches, window):
            docs = ids[np.searchsorted(paths.first, paths.start, "right") - 1]
            order = np.lexsort((docs, paths.keys))
            keys, docs = paths.keys[order], docs[order]
            new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.empty(0, np.int64)
            last = np.append(new[1:], len(keys))[:len(new)] - 1
            yield pa.RecordBatch.from_arrays(_longs(keys[new], docs[new], docs[last]), ["key", "low", "high"])

    found = texts.mapInArrow(run, "key long, low long, high long")
    return found.groupBy("key").agg(F.min("low").alias("low"), F.max("high").alias("high")).where("low < high").select("key")


def _written(table: DataFrame, name: str) -> DataFrame:
    """The table from a copy in the shared folder, so that it is computed once."""
    path = new_work_dir(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def keys_bitmap(table: DataFrame, key: Column) -> np.ndarray:
    """The low bits of a column's values as a bitmap."""
    keys = _written(table.select(key.alias("key")), "passage_keys")
    size = min(MOST_BITS, max(1 << 15, 1 << (BITS_FOR_KEY * keys.count()).bit_length()))
    return slot_bitmap(keys.select(F.col("key").bitwiseAND(F.lit(size - 1)).alias("slot")), "slot", size)


def occurrences(texts: DataFrame, window: int, wanted: np.ndarray) -> DataFrame:
    """``key, mark, doc, place`` of the paths whose keys are in a bitmap. A place
    is the number of the first word and that of edges."""
    last = np.uint64(len(wanted) * 8 - 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, paths in _slices(batches, window):
            near = in_bitmap(wanted, (paths.keys & last).astype(np.int64))
            start, count = paths.start[near], paths.count[near]
            text = np.searchsorted(paths.first, start, "right") - 1
            yield pa.RecordBatch.from_arrays(_longs(paths.keys[near], paths.marks(start, count), ids[text], (start - paths.first[text]) * 16 + count),
                                             ["key", "mark", "doc", "place"])

    return _written(texts.mapInArrow(run, "key long, mark long, doc long, place long"), "passages")


def single_edges(texts: DataFrame, window: int, wanted: np.ndarray) -> DataFrame:
    """``key, edge, doc, mark, bit`` for each edge of the paths whose mark and
    document are in a bitmap; the bit tells the edge's place in its path."""
    last = np.uint64(len(wanted) * 8 - 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, paths in _slices(batches, window):
            docs = ids[np.searchsorted(paths.first, paths.start, "right") - 1]
            marks = paths.marks(paths.start, paths.count)
            near = np.flatnonzero(in_bitmap(wanted, ((marks ^ docs.view(np.uint64)) & last).astype(np.int64)))
            count = paths.count[near]
            place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            near = np.repeat(near, count)
            yield pa.RecordBatch.from_arrays(_longs(paths.keys[near], paths.edges[paths.start[near] + place], docs[near], marks[near], 1 << place),
                                             ["key", "edge", "doc", "mark", "bit"])

    return _written(texts.mapInArrow(run, "key long, edge long, doc long, mark long, bit long"), "edges")


def repeated_places(texts: DataFrame, window: int) -> DataFrame:
    """``doc, place, mark, gone``: the paths with edges that stand in a smaller
    document too, and these edges as bits."""
    paths = occurrences(texts, window, keys_bitmap(shared_keys(texts, window), F.col("key")))
    distinct = _written(paths.groupBy("key", "mark").agg(F.min("doc").alias("least"), F.max("doc").alias("most")), "paths")
    branching = distinct.groupBy("key").agg(F.count("*").alias("paths")).where("paths > 1").select("key")
    whole = distinct.where("least < most").select("key", "mark", F.array(F.struct(F.lit(-1).cast("long").alias("bit"), "least")).alias("first"))
    # Each path that branches off is taken apart once, in the first document that has it.
    edges = single_edges(texts, window, keys_bitmap(distinct.join(branching, "key", "left_semi"), F.col("mark").bitwiseXOR(F.col("least"))))
    least = edges.groupBy("key", "edge").agg(F.min("doc").alias("least"), F.max("doc").alias("most")).where("least < most").drop("most")
    apart = edges.drop("doc").join(least, ["key", "edge"]).groupBy("key", "mark").agg(F.collect_set(F.struct("bit", "least")).alias("first"))
    earlier = F.filter("first", lambda edge: edge["least"] < F.col("doc"))
    return (paths.join(whole.unionByName(apart), ["key", "mark"])
            .select("doc", "place", "mark", F.aggregate(earlier, F.lit(0).cast("long"), lambda bits, edge: bits.bitwiseOR(edge["bit"])).alias("gone"))
            .where("gone <> 0"))


def without_repeated_passages(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW,
                              finish: Callable[[list[bytes]], object] = lambda words: b" ".join(words).decode(),
                              result: T.StructField = T.StructField("kept_text", T.StringType())) -> DataFrame:
    """``id``, ``n_words``, ``n_removed`` and the text without repeated passages.

    Words are runs without ASCII white space, taken as they are. A word goes if it is
    covered by ``window`` (up to 15) consecutive words that also stand in a row with a
    smaller id. Passages are judged on the texts as given, so one that stands in
    three documents stays in the first alone. Kept words are joined by single
    spaces; ``finish`` may turn them into something else than text. NULL and empty texts
    have no words. Rows with a NULL id keep all words, and others keep theirs
    whatever these hold. Rows that repeat an id are judged one by one.
    """
    if not 2 <= window < 16:
        raise ValueError("a window has 2 to 15 words")
    texts = documents.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))
    found = _written(repeated_places(texts.where("id is not null"), window).groupBy(F.col("doc").alias("id"))
                     .agg(F.collect_list(F.struct("place", "mark", "gone")).alias("places")), "repeated_passages")

    wanted = keys_bitmap(found, F.col("id"))

    def chosen(batch: pa.RecordBatch) -> np.ndarray:
        """Rows that may have repeated passages."""
        ids = batch.column(0)
        return in_bitmap(wanted, ids.fill_null(0).to_numpy() & (len(wanted) * 8 - 1)) & ids.is_valid().to_numpy(zero_copy_only=False)

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(chosen(batch)))

    def far(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.filter(pa.array(~chosen(batch)))
            yield from run([rows.append_column("places", pa.nulls(len(rows), places_type))])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(slices_by_bytes(whole, 1) for whole in batches):
            first, stays = _kept_words(batch.column(1), batch.column(2), window)
            kept = [finish(list(compress(text.split(), stays[start:end])))
                    for text, start, end in zip(batch.column(1).cast(pa.binary()).to_pylist(), first, first[1:])]
            before = np.concatenate([[0], np.cumsum(~stays)])[first]
            yield pa.RecordBatch.from_arrays([batch.column(0), *_longs(np.diff(first), np.diff(before)), pa.array(kept)],
                                             ["id", "n_words", "n_removed", result.name])

    places_type = pa.list_(pa.struct([("place", pa.int64()), ("mark", pa.int64()), ("gone", pa.int64())]))
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()), result])
    # Only texts with repeated passages are shuffled.
    return texts.mapInArrow(far, schema).unionByName(
        texts.mapInArrow(near, texts.schema).join(found, "id", "left").select("id", "text", "places").mapInArrow(run, schema))


def _kept_words(texts: pa.Array, places: pa.Array, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The number of each text's first word, and which words stay. A place counts
    only if its words have the mark."""
    words = word_hashes(texts, fold_case=False)
    text = np.repeat(np.arange(len(texts)), places.value_lengths().fill_null(0).to_numpy())
    change = np.zeros(words.first[-1] + 1, np.int64)
    if len(text):
        paths = Paths(words, window)
        place, marks, gone = (part.to_numpy() for part in places.flatten().flatten())
        start, count = words.first[text] + place // 16, place % 16
        there = np.flatnonzero(start + count + window - 1 <= words.first[text + 1])
        there = there[paths.marks(start[there], count[there]).view(np.int64) == marks[there]]
        start, count, gone = start[there], count[there], gone[there]
        for offset in range(window):
            edges = start[(count > offset) & (gone >> offset & 1 == 1)] + offset
            np.add.at(change, edges, 1)
            np.add.at(change, edges + window, -1)
    return words.first, np.cumsum(change[:-1]) == 0


def document_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document stand in earlier ones, and a digest of the rest."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return without_repeated_passages(documents, finish=lambda words: hashlib.sha256(b" ".join(words)).hexdigest(),
                                     result=T.StructField("kept_sha256", T.StringType())).withColumnRenamed("id", "doc_id")
