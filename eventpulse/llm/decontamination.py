"""Find documents that hold test items of a benchmark, edited copies included.

Runs of four words that an item shares with a document are seeds. A bitmap of
the items' runs, of fixed size, cuts each document down to the passages around
possible seeds. Each passage and item that share a seed are a pair. If enough of
the item's words are in the passage, local alignment of the two word sequences
(Smith and Waterman) scores it.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventpulse.llm.batches import slices_by_bytes
from eventpulse.llm.bitmaps import BITS, in_bitmap, slot_bitmap
from eventpulse.llm.word_hashes import WHITE_SPACE, Words, shingles, word_hashes
from eventpulse.session import work_root

SEED_WORDS = 4
SEPARATORS = WHITE_SPACE + string.punctuation.encode()
#: A margin that makes any text one passage.
WHOLE = 1 << 40
#: Gains and losses of the alignment, in the item's words.
MATCH, MISMATCH, GAP = 1.0, -0.5, -0.5
#: Share of the best possible score from which a document holds an item.
LEAST_SCORE = 0.5


def _runs(words: Words) -> Words:
    """Hashes of runs of exactly ``SEED_WORDS`` words, aligned with the words
    that begin them; shorter texts have none."""
    found = shingles(words, SEED_WORDS)
    long_enough = np.diff(words.first) >= SEED_WORDS
    keep = np.repeat(long_enough, np.diff(found.first))
    counts = np.where(long_enough, np.diff(found.first), 0)
    return Words(found.hashes[keep], np.concatenate([[0], np.cumsum(counts)]))


def _lists(parts: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, parts)]).astype(np.int32)
    flat = np.concatenate([np.empty(0, np.uint64), *parts]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))


def passages(texts: DataFrame, bits: np.ndarray | None, margin: int) -> DataFrame:
    """``id, start, words, runs`` for the passages of ``texts(id, text)``.

    A passage reaches ``margin`` words beyond runs whose slot is in ``bits``;
    those that overlap are one. Without ``bits`` all runs count.
    """
    schema = T.StructType([texts.schema["id"], T.StructField("start", T.LongType()),
                           T.StructField("words", T.ArrayType(T.LongType())), T.StructField("runs", T.ArrayType(T.LongType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices_by_bytes(whole, 1):
                words = word_hashes(batch.column(1), SEPARATORS)
                runs = _runs(words)
                hit = (np.ones(len(runs.hashes), bool) if bits is None
                       else in_bitmap(bits, (runs.hashes & np.uint64(BITS - 1)).astype(np.int64)))
                rows, starts, held, seeds = [], [], [], []
                found = np.flatnonzero(hit)
                text_of = np.searchsorted(runs.first, found, side="right") - 1
                for text in np.unique(text_of):
                    at = found[text_of == text] - runs.first[text]
                    first, last = words.first[text], words.first[text + 1]
                    for group in np.split(at, np.flatnonzero(np.diff(at) > 2 * margin) + 1):
                        begin = max(0, group[0] - margin)
                        end = min(last - first, group[-1] + SEED_WORDS + margin)
                        rows.append(text)
                        starts.append(begin)
                        held.append(words.hashes[first + begin:first + end])
                        seeds.append(np.unique(runs.hashes[runs.first[text] + group]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(starts, pa.int64()), _lists(held), _lists(seeds)],
                    ["id", "start", "words", "runs"])

    return texts.select("id", F.lower(F.coalesce("text", F.lit(""))).alias("text")).mapInArrow(run, schema)


def alignment(item: np.ndarray, passage: np.ndarray) -> tuple[float, int]:
    """Best local alignment: its share of the score of a full copy, and the
    place in the passage where it ends."""
    places = np.arange(len(passage) + 1) * GAP
    row, best, end = np.zeros(len(passage) + 1), 0.0, 0
    for word in item:
        new = np.maximum(0.0, row + GAP)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(passage == word, MATCH, MISMATCH))
        row = np.maximum.accumulate(new - places) + places  # gaps of any length in the item
        if (top := row.argmax()) and row[top] > best:
            best, end = float(row[top]), int(top)
    return best / (MATCH * len(item)), end


def contaminated_documents(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           item_col: str = "item_id", item_text_col: str = "text", least_score: float = LEAST_SCORE) -> DataFrame:
    """``id, item_id, score, end_word`` for each document and item it holds.

    Words are compared in lower case without ASCII punctuation. ``score`` is 1
    for a full copy, less for an edited or partial one; the best passage counts.
    Items of fewer than four words are no evidence and match nothing, nor do
    NULL or empty texts. Rows that repeat an id or item give one result row.
    """
    work_root(documents.sparkSession)
    items = passages(benchmark.select(F.col(f"`{item_col}`").alias("id"), F.col(f"`{item_text_col}`").alias("text")), None, WHOLE).checkpoint()
    margin = items.agg(F.max(F.size("words"))).first()[0] or 0
    seeds = items.select(F.col("id").alias("item_id"), F.explode("runs").alias("run")).distinct()
    bits = slot_bitmap(seeds.select(F.col("run").bitwiseAND(F.lit(BITS - 1)).alias("slot")), "slot")
    near = passages(documents.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text")), bits, margin)
    near = near.withColumn("passage", F.xxhash64("id", "start", "words")).checkpoint()
    found = near.select("passage", F.explode("runs").alias("run"))
    pairs = (found.join(seeds, "run").select("passage", "item_id").distinct()
             .join(near.select("passage", "id", "start", "words"), "passage")
             .join(items.select(F.col("id").alias("item_id"), F.col("words").alias("item_words")), "item_id"))
    schema = T.StructType([near.schema["id"], T.StructField("item_id", items.schema["id"].dataType),
                           T.StructField("score", T.DoubleType()), T.StructField("end_word", T.LongType())])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = [(item.values.to_numpy(), words.values.to_numpy()) for item, words in zip(batch.column(4), batch.column(3))]
            # The score is at most the share of the item's words that the passage has.
            scored = [alignment(item, words) if np.isin(item, words).mean() >= least_score else (0.0, 0) for item, words in both]
            ends = [start.as_py() + end for start, (_, end) in zip(batch.column(2), scored)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array([s for s, _ in scored], pa.float64()),
                                              pa.array(ends, pa.int64())], schema.fieldNames())

    scored = pairs.select("id", "item_id", "start", "words", "item_words").mapInArrow(align, schema)
    return (scored.where((F.col("score") >= least_score) & (F.col("score") > 0)).groupBy("id", "item_id")
            .agg(F.max("score").alias("score"), F.max_by("end_word", "score").alias("end_word")))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold an item of the benchmark, with the item and score."""
    documents, benchmark = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return contaminated_documents(documents, benchmark).withColumnRenamed("id", "doc_id")
