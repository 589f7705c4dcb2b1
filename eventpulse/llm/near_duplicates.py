"""Near-duplicate documents by MinHash bands, odd sketches and exact checks.

Each document's set of word shingles gives a row of MinHash samples. Bands of
samples find candidates. The samples are also folded into a bitmap in which
each one flips a bit: two bitmaps differ in few bits only if the sets are very
alike, so the population count of their XOR drops poor candidates for the price
of eight machine words. What remains is confirmed on the full shingle sets.

In a large group of edited copies most pairs are not alike enough, and bands
can't tell. Documents that are still undecided after a first step are therefore
compared only if they share one of their rarest shingles, which all pairs that
are alike enough do.

Documents with equal sets are one class from the start, so copies are never
compared with each other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventpulse.llm.batches import slices_by_bytes, with_columns_from_text
from eventpulse.llm.bitmaps import bitmap_slot, in_bitmap, slot_bitmap
from eventpulse.llm.components import divided, link_members, link_to_first, shared_buckets
from eventpulse.llm.word_hashes import distinct_sets, mixed, shingles, word_hashes
from eventpulse.session import shuffles_freed, work_root

#: At similarity 0.85 all 24 bands miss a pair once in a million; at 0.8, once in 15,000.
BANDS, BAND_SAMPLES = 24, 5
SKETCH_BITS = 512
#: A pair is dropped unchecked only if its estimate is this far below the
#: threshold, which is over four standard deviations of the estimate.
SKETCH_MARGIN = 0.15

SKETCH_FIELDS = T.StructType([
    T.StructField("n_shingles", T.LongType()),
    T.StructField("set_key", T.BinaryType()),
    T.StructField("bands", T.ArrayType(T.LongType())),
    T.StructField("sketch", T.ArrayType(T.LongType())),
])


def _longs(matrix: np.ndarray) -> pa.Array:
    rows, width = matrix.shape
    return pa.ListArray.from_arrays(pa.array(np.arange(rows + 1, dtype=np.int32) * width),
                                    pa.array(matrix.view(np.int64).ravel()))


def sketch_texts(texts: pa.Array, size: int) -> list[pa.Array]:
    """Set size, a 128-bit key of the set, band keys and odd sketch of each text."""
    sets = distinct_sets(shingles(word_hashes(texts), size))
    counts = np.array([len(s) for s in sets], np.int64)
    filled = np.flatnonzero(counts)
    samples = BANDS * BAND_SAMPLES
    lowest = np.zeros((len(sets), samples), np.uint64)
    keys = np.zeros((len(sets), 2), np.uint64)
    if len(filled):
        values = np.concatenate(sets)
        starts = (np.cumsum(counts) - counts)[filled]
        for i in range(samples):
            factor, shift = mixed(np.array([2 * i + 1, 2 * i + 2], np.uint64))
            hashed = (values ^ shift) * (factor | np.uint64(1))
            lowest[filled, i] = np.minimum.reduceat(hashed ^ (hashed >> np.uint64(32)), starts)
        for i, salt in enumerate(mixed(np.array([1, 2], np.uint64))):
            keys[filled, i] = np.add.reduceat(mixed(values + salt), starts)
    folded = np.zeros((len(sets), BANDS), np.uint64)
    for i in range(BAND_SAMPLES):
        folded = mixed(folded + lowest[:, i * BANDS:(i + 1) * BANDS]) + np.arange(BANDS, dtype=np.uint64)
    places = (mixed(lowest + np.arange(samples, dtype=np.uint64)) % np.uint64(SKETCH_BITS)).astype(np.int64)
    places += np.arange(len(sets))[:, None] * SKETCH_BITS
    flips = np.bincount(places.ravel(), minlength=len(sets) * SKETCH_BITS) & 1
    bitmaps = np.packbits(flips.astype(np.uint8)).view(np.uint64).reshape(len(sets), SKETCH_BITS // 64)
    return [pa.array(counts), pa.array([row.tobytes() for row in keys], pa.binary()), _longs(folded), _longs(bitmaps)]


def most_differing_bits(similarity: float) -> int:
    """Bits in which two odd sketches differ when their estimate is ``similarity``."""
    share = 4 * BANDS * BAND_SAMPLES * (1 - similarity) / SKETCH_BITS
    return math.ceil(SKETCH_BITS / 2 * (1 - math.exp(-share)))


def differing_bits(a: F.Column, b: F.Column) -> F.Column:
    """Population count of the XOR of two sketches."""
    return sum((F.bit_count(a[i].bitwiseXOR(b[i])) for i in range(SKETCH_BITS // 64)), F.lit(0))


def near_duplicate_components(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                              size: int = 5, percent: int = 80) -> DataFrame:
    """``id``, ``n_shingles``, ``component_id`` and ``kept`` for every document.

    Words are runs without ASCII white space, A-Z taken as a-z. Two documents
    are linked if their sets of ``size``-word shingles have 100 * intersection
    >= ``percent`` * union; a component is named after the smallest id that is
    reachable, and that document is kept. A text with fewer words is one
    shingle. NULL and blank texts have none and are linked with nothing. A row
    with a NULL id is its own component, NULL, and is kept. Rows that repeat an
    id count as one document with the links of all their texts.
    """
    work_root(documents.sparkSession)
    rows = documents.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    sketched = with_columns_from_text(rows, "text", SKETCH_FIELDS, lambda texts: sketch_texts(texts, size)).drop("text").checkpoint()
    classes = (sketched.where("n_shingles > 0 and id is not null").groupBy("set_key")
               .agg(F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"),
                    F.first("bands").alias("bands"), F.first("sketch").alias("sketch")).checkpoint())
    limit = most_differing_bits(percent / 100 - SKETCH_MARGIN)

    def distance(a: F.Column, b: F.Column) -> F.Column:
        """Differing bits; NULL if the sets can't have enough in common. What both
        have comes no earlier in either than the shingle that they were found by."""
        common = F.least(a["n_shingles"] - a["place"], b["n_shingles"] - b["place"]) + 1
        enough = common * (100 + percent) >= (a["n_shingles"] + b["n_shingles"]) * percent
        return F.when(enough, differing_bits(a["sketch"], b["sketch"]))

    def agree(a: F.Column, b: F.Column) -> F.Column:
        both = F.size(F.array_intersect(a, b))
        return both * 100 >= (F.size(a) + F.size(b) - both) * percent

    members = classes.select("id", F.posexplode("bands").alias("band", "key")).select(
        F.xxhash64("band", "key").alias("bucket"), "id")
    sketches = classes.select("id", F.struct("n_shingles", "sketch", F.lit(1).alias("place")).alias("sketch"))
    with shuffles_freed(documents.sparkSession):
        shared = shared_buckets(members, sketches)
        components = link_to_first(shared, distance, limit, lambda ids: shingle_sets(rows, ids, size), agree)
        undecided = divided(shared.where("size > 2"), components).select("id").distinct().checkpoint()
        sets = shingle_sets(rows, undecided, size).checkpoint()
        components = link_members(rarest_shingles(sets, sketches, percent), components, distance, limit,
                                  lambda ids: sets.join(ids, "id", "left_semi"), agree)
    named = (classes.join(components, "id", "left")
             .select("set_key", F.coalesce("component", "id").alias("component_id")))
    return (sketched.select("id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_key")).alias("set_key"))
            .join(named, "set_key", "left")
            .select("id", "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True))))


def rarest_shingles(sets: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """``(bucket, id, size, sketch)``: buckets of ``sets(id, evidence)`` that hold
    every pair with 100 * intersection >= ``percent`` * union.

    With shingles ordered from rare to common, two such sets have one in common
    before either has had more than it may have alone. So each set enters the
    buckets of its first shingles only, and ``place`` in its sketch tells how
    many it has had. A copy with many edits has rare ones there, not those of the
    whole group.
    """
    whole = sets.select("id", F.size("evidence").alias("n"), F.xxhash64("evidence").alias("own"), "evidence")  # once a set, not once a shingle
    runs = whole.select("id", "n", "own", F.explode("evidence").alias("bucket"))
    uses = runs.groupBy("bucket").agg(F.count("*").alias("uses")).where("uses > 1")
    ordered = (runs.join(uses, "bucket").groupBy("id", "n", "own")
               .agg(F.sort_array(F.collect_list(F.struct("uses", "bucket"))).alias("common")))
    alone = F.col("n") - F.size("common")  # these come first and are in no other set
    room = F.col("n") - F.ceil(F.col("n") * percent / 100).cast("int") + 1 - alone
    entered = (ordered.where(room > 0).select("id", "n", alone.alias("alone"), F.posexplode(F.slice("common", 1, room)).alias("at", "run"))
               .select("id", "n", F.col("run.bucket").alias("bucket"), (F.col("alone") + F.col("at") + 1).alias("place")).checkpoint())
    sizes = entered.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    return (entered.join(sizes, "bucket").join(sketches, "id").where(F.col("n") == F.col("sketch.n_shingles"))
            .select("bucket", "id", "size", F.col("sketch").withField("place", F.col("place")).alias("sketch")).checkpoint())


def shingle_sets(rows: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """``id`` and its full set of shingle hashes, for those ``rows(id, text)``
    that are in ``ids``. A bitmap of the ids keeps other texts from the shuffle."""
    wanted = slot_bitmap(ids.select(bitmap_slot("id").alias("slot")), "slot")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            near = whole.filter(pa.array(in_bitmap(wanted, whole.column(0).to_numpy())))
            for batch in slices_by_bytes(near, 2):
                found = distinct_sets(shingles(word_hashes(batch.column(2)), size))
                offsets = np.cumsum([0, *map(len, found)]).astype(np.int32)
                sets = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(found).view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column(1), sets], ["id", "evidence"])

    texts = rows.where("id is not null").select(bitmap_slot("id").alias("slot"), "id", F.coalesce("text", F.lit("")).alias("text"))
    schema = T.StructType([rows.schema["id"], T.StructField("evidence", T.ArrayType(T.LongType()))])
    return texts.mapInArrow(run, schema).join(ids, "id", "left_semi")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents whose three-word shingles are alike to 85 per cent."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return near_duplicate_components(documents, size=3, percent=85).withColumnRenamed("id", "doc_id")
