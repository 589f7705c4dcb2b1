"""Bounded samples of labelled documents for training classifiers."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo ``folds``."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds))


def training_sample(documents: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """``(text, label)`` of at most ``most`` of ``labels(doc_id, label)`` for each
    of the labels 0 and 1, drawn by hash. The drawn labels are so few that they
    are sent to every task."""
    def drawn(label: int) -> DataFrame:
        return labels.where(F.col("label") == label).orderBy(F.xxhash64("doc_id", F.lit("sample")), "doc_id").limit(most)

    return (documents.select("doc_id", "text").join(F.broadcast(drawn(0).union(drawn(1))), "doc_id")
            .select(F.coalesce("text", F.lit("")).alias("text"), F.col("label").cast("int").alias("label")))


def trained(sample: DataFrame, train: Callable[[pa.Array, np.ndarray], Any]) -> Any:
    """What ``train`` makes of a bounded sample, its first column and its labels.

    Training runs in one task, so the driver only ever holds the model, and a
    lost executor means another attempt. Rows are sorted first: the model is the
    same whatever the order in which they arrive. Only the sample is moved to
    that task, not the scan it comes from. ``train`` also gets an empty sample.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrays = [pa.RecordBatch.from_arrays([b.column(0).cast(pa.large_string()), b.column(1)], ["value", "label"]) for b in batches]
        rows = pa.Table.from_batches(arrays, schema=pa.schema([("value", pa.large_string()), ("label", pa.int32())])).sort_by(
            [("value", "ascending"), ("label", "ascending")])
        values = rows["value"].combine_chunks()
        values = values.chunk(0) if isinstance(values, pa.ChunkedArray) else values
        model = train(values, rows["label"].to_numpy().astype(np.float32))
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)], pa.binary())], ["model"])

    made = sample.repartition(1).mapInArrow(run, "model binary").first()
    return pickle.loads(made["model"]) if made else train(pa.array([], pa.large_string()), np.empty(0, np.float32))
