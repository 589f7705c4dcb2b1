"""How document filters interact: what each one removes in every order of use,
what it alone removes, and which good or toxic documents it costs.

Whether a text repeats that of another document takes the most work, since whole
texts have to be compared. Texts are dealt out by ranges of their beginnings. A
range ends at the shortest prefix that tells a text from its neighbour in order,
so prefixes are short where texts differ early and long where many begin alike.
Within a range, the texts go into a compressed trie whose terminals hold the
smallest id. A task first puts its own texts into such a trie, so of a group of
copies only one leaves it.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventpulse.llm.batches import slices_by_bytes

#: In order of their bits: too few words, too repetitive, too many capitals, marks of code or markup, a copy.
FILTERS = "ABCDE"
LEAST_WORDS, LEAST_DISTINCT_PERCENT, MOST_CAPITALS_PERCENT = 200, 50, 2
CAPITALS, MARKS = bytes(range(65, 91)), b"#$%&*|"
CONTINUATION = bytes(range(0x80, 0xC0))
COPY = 1 << FILTERS.index("E")

#: Text in a range, so in a trie, and texts looked at for each boundary.
RANGE_BYTES, SAMPLES = 16 << 20, 16
#: Boundaries found by one task.
SORTED_TOGETHER = 256


class TextTrie:
    """A compressed trie of whole texts. A node is a list of its label, its
    children by first byte and the smallest id of the texts that end there."""

    def __init__(self):
        self.root: list = [b"", {}, None]

    def insert(self, text: bytes, name: int | None) -> list:
        """Add a text and return its terminal."""
        node, at = self.root, 0
        while at < len(text):
            child = node[1].get(text[at])
            if child is None:
                child = node[1][text[at]] = [text[at:], {}, None]
            elif not text.startswith(child[0], at):
                shared = self._shared(child[0], text, at)
                upper = node[1][text[at]] = [child[0][:shared], {child[0][shared]: child}, None]
                child[0] = child[0][shared:]
                child = upper
            node, at = child, at + len(child[0])
        if name is not None and (node[2] is None or name < node[2]):
            node[2] = name
        return node

    @staticmethod
    def _shared(label: bytes, text: bytes, at: int) -> int:
        """How many first bytes of the label stand in the text at a place."""
        known, most = 1, min(len(label), len(text) - at)
        while known < most:
            middle = (known + most + 1) // 2
            if text.startswith(label[known:middle], at + known):
                known = middle
            else:
                most = middle - 1
        return known


def failed_text_filters(text: bytes) -> int:
    """The filters, as bits, that a text fails by itself."""
    words = text.split()
    capitals = len(text) - len(text.translate(None, CAPITALS))
    letters = len(text) - len(text.translate(None, CONTINUATION))
    return ((len(words) < LEAST_WORDS) | (100 * len(set(words)) < LEAST_DISTINCT_PERCENT * len(words)) << 1
            | (100 * capitals > MOST_CAPITALS_PERCENT * letters) << 2 | (len(text) != len(text.translate(None, MARKS))) << 3)


def text_boundaries(texts: DataFrame, ranges: int, rows: int) -> list[bytes]:
    """About ``ranges`` prefixes that divide the distinct texts evenly.

    The sample is drawn by the texts' hashes, so copies count once, and sorted
    by Spark. Only the prefixes, one for each range, reach the driver."""
    every = max(1, rows // (ranges * SAMPLES))
    sample = texts.where(F.pmod(F.xxhash64("text"), F.lit(every)) == 0).groupBy(F.xxhash64("text").alias("key")).agg(F.min("text").alias("text"))
    step = SAMPLES if every > 1 else max(1, rows // ranges)

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, before = 0, b""
        for batch in batches:
            found = []
            for text in batch.column(0).to_pylist():
                place += 1
                if place % step == 0:
                    same = TextTrie._shared(text, before, 0) if text[:1] == before[:1] and text else 0
                    found.append(text[:same + 1])
                before = text
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], ["prefix"])

    # Spark shows the driver some texts for each partition it sorts into, so these are few.
    ordered = sample.select("text").repartitionByRange(ranges // SORTED_TOGETHER + 1, "text").sortWithinPartitions("text")
    return sorted({bytes(row[0]) for row in ordered.mapInArrow(prefixes, "prefix binary").collect()})


def filter_failures(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """``id, part, failed, rows``: the filters that each document fails, as bits.

    The last filter fails a text that a document with a smaller id has too. NULL
    texts are empty, and so copies of each other; a NULL id is neither smaller
    nor larger than others. Rows alike in all three columns come as one, with their
    number in ``rows``. Other columns are not read.
    """
    texts = documents.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.coalesce(F.col(f"`{part_col}`").cast("string"), F.lit("")).alias("part"),
                             F.coalesce(F.col(f"`{text_col}`"), F.lit("")).cast("binary").alias("text"))
    size = texts.agg(F.count("*").alias("rows"), F.sum(F.length("text")).alias("bytes")).first()
    tasks = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = max((size["bytes"] or 0) // RANGE_BYTES, 4 * tasks)
    boundaries = text_boundaries(texts, ranges, size["rows"])
    schema = T.StructType([T.StructField(name, kind) for name, kind in (
        ("range", T.IntegerType()), ("id", T.LongType()), ("part", T.StringType()), ("failed", T.IntegerType()), ("rows", T.LongType()), ("text", T.BinaryType()))])

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Texts that no smaller id has in their slice, each once; all other rows without their text."""
        turn = 0
        for whole in batches:
            for batch in slices_by_bytes(whole, 2):
                trie, rows, firsts = TextTrie(), [], Counter()
                texts = batch.column(2).to_pylist()
                for name, part, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), texts):
                    rows.append((name, part, trie.insert(text, name)))
                known = {}
                for (name, part, end), text in zip(rows, texts):
                    if id(end) not in known:
                        known[id(end)] = failed_text_filters(text), text
                    firsts[name, part, id(end), name is not None and name > end[2]] += 1
                out = []
                for (name, part, end, copy), count in firsts.items():
                    failed, text = known[end]
                    turn += 1  # rows that are decided may go anywhere
                    out.append((turn % (len(boundaries) + 1), name, part, failed | COPY, count, None) if copy
                               else (bisect_right(boundaries, text), name, part, failed, count, text))
                yield _rows(out, schema)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One trie after the other: the rows come sorted by range."""
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            number = batch.column(0).to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(number)) + 1).tolist(), len(number)]
            for start, end in zip(cuts, cuts[1:]):
                if waiting and end > start and waiting[-1].column(0)[0].as_py() != number[start]:
                    yield from _copies_marked(waiting)
                    waiting = []
                if end > start:
                    waiting.append(batch.slice(start, end - start))
        yield from _copies_marked(waiting)

    dealt = texts.mapInArrow(combine, schema).repartitionById(tasks, F.floor(F.col("range") * F.lit(tasks) / F.lit(len(boundaries) + 1)).cast("int"))
    return dealt.sortWithinPartitions("range").mapInArrow(compare, T.StructType(schema.fields[1:5]))


def _rows(rows: list[tuple], schema: T.StructType) -> pa.RecordBatch:
    kinds = {T.IntegerType(): pa.int32(), T.LongType(): pa.int64(), T.StringType(): pa.string(), T.BinaryType(): pa.binary()}
    columns = zip(*rows) if rows else [[] for _ in schema.fields]
    return pa.RecordBatch.from_arrays([pa.array(column, kinds[field.dataType]) for column, field in zip(columns, schema.fields)], schema.fieldNames())


def _copies_marked(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of a range, without range and text, with the copies marked."""
    trie = TextTrie()
    ends = [[None if text is None else trie.insert(text, name) for name, text in zip(batch.column(1).to_pylist(), batch.column(5).to_pylist())]
            for batch in batches]
    for batch, terminals in zip(batches, ends):
        copies = np.array([end is not None and name is not None and name > end[2] for name, end in zip(batch.column(1).to_pylist(), terminals)], bool)
        failed = batch.column(3).to_numpy() | np.where(copies, COPY, 0).astype(np.int32)
        yield pa.RecordBatch.from_arrays([batch.column(1), batch.column(2), pa.array(failed, pa.int32()), batch.column(4)], ["id", "part", "failed", "rows"])


def interaction_report(failures: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter does at each place of every order, for each part.

    ``failures`` is what :func:`filter_failures` returns, ``labels`` has ``doc_id``,
    ``quality`` and ``toxic``; of repeated labels, any 1 counts. Only the number of
    rows for each set of failed filters goes into the orders. ``shapley`` adds up
    what the filter removes over all orders.
    """
    marks = labels.where("doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("bad"))
    sets = (failures.join(marks, "id", "left").groupBy("part", "failed")
            .agg(F.sum("rows").alias("rows"), F.sum(F.col("rows") * F.coalesce("good", F.lit(0))).alias("good"),
                 F.sum(F.col("rows") * F.coalesce("bad", F.lit(0))).alias("bad")))
    orders = ["".join(order) for order in permutations(FILTERS)]
    bit = {name: 1 << place for place, name in enumerate(FILTERS)}
    # A filter removes the same wherever the same others came before it.
    steps: dict[tuple[int, int], list[str]] = {}
    for order in orders:
        for place, name in enumerate(order):
            steps.setdefault((bit[name], sum(bit[other] for other in order[:place])), []).append(f"{order}{place + 1}")
    literal = F.array(*[F.struct(F.lit(own).alias("own"), F.lit(before).alias("before"), F.lit(" ".join(where)).alias("where"))
                        for (own, before), where in steps.items()])
    fails, earlier = F.col("failed").bitwiseAND(F.col("own")) != 0, F.col("failed").bitwiseAND(F.col("before")) != 0
    removed, share = fails & ~earlier, F.floor(F.lit(len(orders)) / F.greatest(F.bit_count("failed"), F.lit(1)))

    def total(rows: str | F.Column, condition: F.Column, name: str) -> F.Column:
        return F.sum(F.when(condition, rows if isinstance(rows, F.Column) else F.col(rows)).otherwise(0)).cast("long").alias(name)

    counted = (sets.select("*", F.inline(literal)).groupBy("part", "own", "before", "where").agg(
        total("rows", ~fails & ~earlier, "kept"), total("rows", removed, "removed"), total("rows", fails & earlier, "redundant"),
        total("rows", F.col("failed") == F.col("own"), "unique_fails"), total("good", removed, "good_lost"), total("bad", removed, "toxic_lost"),
        total(F.col("rows") * share, fails, "shapley")))
    return (counted.withColumn("at", F.explode(F.split("where", " ")))
            .select("part", F.substring("at", 1, len(FILTERS)).alias("filter_order"), F.substring("at", -1, 1).cast("int").alias("step"),
                    "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"))


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The interaction of five filters on the documents of each source."""
    documents, labels = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "labels"))
    return interaction_report(filter_failures(documents), labels)
