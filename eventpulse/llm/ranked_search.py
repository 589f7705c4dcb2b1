"""Ranked lexical search: for each query text, the documents that score highest.

Documents are searched in blocks that fit a task. In a block, each term has a
list of the documents that hold it, in order of their ids, with the term's share
of their scores, and a sparse table that gives the largest share in any range
of the list at once. The sum of a query's largest shares bounds the score of
every document in a range. The search takes the ranges with the highest bounds
first, scores the document that has the largest share of all there, and splits
the range at it, until no bound can change the result. Short ranges are scored
whole. The best scores found so far carry over from block to block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventpulse.llm.batches import slices_by_bytes
from eventpulse.session import new_work_dir

#: ASCII bytes that are no letters or digits separate terms; A-Z count as a-z.
FOLDED = bytes(byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)).lower()
#: Bytes of query texts that are searched for in one pass over the documents.
QUERY_BYTES = 4 << 20
#: Entries of term lists in a block; its sparse tables take about 130 times as many bytes.
BLOCK_ENTRIES = 1 << 19
POSITION_BITS = 27
#: Ranges split at a time, and documents in a range that is scored whole.
SPLITS, SHORT_RANGE = 64, 128


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(FOLDED).split()


def term_counts(documents: DataFrame, known: dict[bytes, int]) -> DataFrame:
    """``id, length, terms, counts``: the number of terms of each whole text of
    ``documents(id, text)``, and which of the known terms it holds how often."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(slices_by_bytes(whole, 1) for whole in batches):
            words = [text.translate(FOLDED).split() for text in batch.column(1).cast(pa.binary()).to_pylist()]
            lengths = np.fromiter(map(len, words), np.int64, len(words))
            found = np.fromiter(map(known.get, chain.from_iterable(words), repeat(-1)), np.int64, lengths.sum())
            place = np.repeat(np.arange(len(words)), lengths) * len(known) + found
            place, counts = np.unique(place[found >= 0], return_counts=True)
            first = pa.array(np.searchsorted(place, np.arange(len(words) + 1) * len(known)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lengths), pa.ListArray.from_arrays(first, pa.array(place % len(known), pa.int32())),
                 pa.ListArray.from_arrays(first, pa.array(counts, pa.int32()))], ["id", "length", "terms", "counts"])

    numbers = T.ArrayType(T.IntegerType())
    return documents.select("id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(run, T.StructType([
        documents.schema["id"], T.StructField("length", T.LongType()), T.StructField("terms", numbers), T.StructField("counts", numbers)]))


class Block:
    """The term lists of some documents with their sparse tables."""

    def __init__(self, ids: np.ndarray, place: np.ndarray, terms: np.ndarray, shares: np.ndarray):
        order = np.argsort(ids, kind="stable")
        rank = np.empty(len(ids), np.int64)
        rank[order] = np.arange(len(ids))
        self.ids, self.size = ids[order], len(ids)
        keys = terms.astype(np.int64) * self.size + rank[place]
        order = np.argsort(keys)
        self.keys, self.shares = keys[order], shares[order]
        longest = int(np.bincount(terms).max())
        self.log = np.frexp(np.arange(longest + 1))[1] - 1
        # The largest share of each run of 2**level entries, with its position in the low bits.
        self.tables = np.zeros((int(self.log[-1]) + 1, len(keys)), np.int64)
        self.tables[0] = self.shares << POSITION_BITS | np.arange(len(keys))
        for level in range(1, len(self.tables)):
            half, below = 1 << (level - 1), self.tables[level - 1]
            np.maximum(below[:-half], below[half:], out=self.tables[level, :-half])

    def largest(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The largest entry of each range of a term list, 0 if it is empty."""
        level = self.log[high - low]
        some = level >= 0
        level = np.maximum(level, 0)
        last = len(self.keys) - 1
        return np.where(some, np.maximum(self.tables[level, np.minimum(low, last)], self.tables[level, np.maximum(high - (1 << level), 0)]), 0)

    def search(self, terms: np.ndarray, best: Best) -> None:
        """Offer ``best`` all documents that may belong to the highest."""
        base = terms * self.size
        start, end = np.array([0]), np.array([self.size])
        low, high = np.searchsorted(self.keys, base)[None], np.searchsorted(self.keys, base + self.size)[None]
        tops = self.largest(low, high)
        while True:
            bound = (tops >> POSITION_BITS).sum(1)
            open_ = (bound > best.least) | (bound == best.least) & (self.ids[np.minimum(start, self.size - 1)] < best.last)
            short = open_ & (end - start <= SHORT_RANGE)
            if short.any():
                self._score(low[short], high[short], best)
            left = np.flatnonzero(open_ & ~short)
            if not len(left):
                return
            highest = np.argsort(-bound[left], kind="stable")
            turn, rest = left[highest[:SPLITS]], left[highest[SPLITS:]]
            at = self.keys[tops[turn].max(1) & ((1 << POSITION_BITS) - 1)] % self.size
            wanted = base + at[:, None]
            before = np.searchsorted(self.keys, wanted)
            after = before + (self.keys[np.minimum(before, len(self.keys) - 1)] == wanted)
            best.offer(self.ids[at], np.where(after > before, self.shares[np.minimum(before, len(self.keys) - 1)], 0).sum(1))
            new_low, new_high = np.concatenate([low[turn], after]), np.concatenate([before, high[turn]])
            start, end = np.concatenate([start[turn], at + 1, start[rest]]), np.concatenate([at, end[turn], end[rest]])
            tops = np.concatenate([self.largest(new_low, new_high), tops[rest]])
            low, high = np.concatenate([new_low, low[rest]]), np.concatenate([new_high, high[rest]])

    def _score(self, low: np.ndarray, high: np.ndarray, best: Best) -> None:
        """Score every document of some ranges."""
        low, count = low.ravel(), (high - low).ravel()
        entries = np.arange(count.sum()) + np.repeat(low - (np.cumsum(count) - count), count)
        held, which = np.unique(self.keys[entries] % self.size, return_inverse=True)
        scores = np.zeros(len(held), np.int64)
        np.add.at(scores, which, self.shares[entries])
        best.offer(self.ids[held], scores)


class Best:
    """The ``k`` highest scores above 0 so far; of equal ones those with the smallest ids."""

    def __init__(self, k: int):
        self.k, self.ids, self.scores = k, np.empty(0, np.int64), np.empty(0, np.int64)
        self.least, self.last = 1, np.iinfo(np.int64).max

    def offer(self, ids: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= self.least
        if good.any():
            ids, scores = np.concatenate([self.ids, ids[good]]), np.concatenate([self.scores, scores[good]])
            order = np.lexsort((ids, -scores))[:self.k]
            self.ids, self.scores = ids[order], scores[order]
            if len(order) == self.k:
                self.least, self.last = int(self.scores[-1]), int(self.ids[-1])


def _search_pass(documents: DataFrame, queries: dict, k: int) -> DataFrame | None:
    """``query, id, score``: each task's highest documents for the numbered queries' terms."""
    spark = documents.sparkSession
    known = {term: number for number, term in enumerate(sorted(set().union(*queries.values())))}
    path = new_work_dir(spark, "term_counts")
    term_counts(documents, known).write.parquet(path)
    counted = spark.read.parquet(path)
    sizes = counted.agg(F.count_if(F.col("length") > 0).alias("filled"), F.sum("length").alias("all")).first()
    if not sizes["all"]:
        return None
    filled, total = sizes["filled"], sizes["all"]
    holders = np.zeros(len(known), np.int64)
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[row["term"]] = row["count"]
    weights = np.array([math.floor(1000 * math.log((2 * filled + 2) / (2 * int(n) + 1))) for n in holders], np.int64)
    wanted = {name: np.array(sorted(known[term] for term in terms), np.int64) for name, terms in queries.items()}

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
        kept, entries = [], 0
        for batch in batches:
            kept.append(batch)
            entries += len(batch.column(2).flatten())
            if entries >= BLOCK_ENTRIES:
                yield block(pa.Table.from_batches(kept).combine_chunks())
                kept, entries = [], 0
        if entries:
            yield block(pa.Table.from_batches(kept).combine_chunks())

    def block(table: pa.Table) -> Block:
        ids, lengths = table["id"].to_numpy(), table["length"].to_numpy()
        held = table["terms"].combine_chunks()
        terms, counts = held.flatten().to_numpy(), table["counts"].combine_chunks().flatten().to_numpy().astype(np.int64)
        place = np.repeat(np.arange(len(ids)), held.value_lengths().to_numpy())
        longer = 10 + 90 * lengths * filled // total
        return Block(ids, place, terms, weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * longer[place])))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {name: Best(k) for name in wanted}
        for some in blocks(batches):
            for name, terms in wanted.items():
                some.search(terms, best[name])
        names = np.repeat(np.array(list(best), np.int64), [len(found.ids) for found in best.values()])
        yield pa.RecordBatch.from_arrays([pa.array(names), *(
            pa.array(np.concatenate([getattr(found, part) for found in best.values()]), pa.int64()) for part in ("ids", "scores"))],
            ["query", "id", "score"])

    # Small Arrow batches keep a block near its bound.
    return counted.where("size(terms) > 0 and id is not null").mapInArrow(run, "query long, id long, score long")


def ranked_documents(documents: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` documents that score highest for each item.

    ``documents(doc_id, text)`` and ``items(item_id, text)`` may have more
    columns; ids are integers. Terms are runs of ASCII letters and digits and of
    all other characters beyond ASCII; only A-Z are folded. A term counts more the
    fewer documents hold it, and the more often a document holds it for its length.
    Only scores above 0 count, and of equal ones the smaller ids rank first.
    NULL and empty texts hold no terms, and rows with a NULL id take no part.
    Rows that repeat an item's id are one item with the terms of all; repeated
    documents are ranked one by one. Items are searched for in passes of a bounded size.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long").alias("id"), "text")
    items = items.where("item_id is not null").select(F.col("item_id").cast("long").alias("item_id"), "text")
    passes = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES + 1
    found = spark.createDataFrame([], "query long, id long, score long")
    for turn in range(passes):
        queries: dict[int, set[bytes]] = {}
        for row in items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == turn).toLocalIterator():
            queries.setdefault(row["item_id"], set()).update(terms_of(row["text"]))
        queries = {name: terms for name, terms in queries.items() if terms}
        part = _search_pass(texts, queries, k) if queries else None
        found = found if part is None else found.unionByName(part)
    order = Window.partitionBy("query").orderBy(F.col("score").desc(), "id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select(F.col("query").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
