"""A small convolutional network over bytes that scores a text's quality.

Learned filters slide over overlapping chunks that cover the whole text. Each
filter keeps its strongest response in a chunk; the mean and the maximum of
these over all chunks are combined into one probability. Training and scoring
use numpy alone.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventpulse.llm.batches import with_columns_from_text
from eventpulse.llm.labelled import fold, trained, training_sample

WIDTH, STRIDE, FILTERS = 8, 2, 16
CHUNK = 256
CHUNK_BYTES = CHUNK + WIDTH - STRIDE
#: Documents of each label that a model is fitted on at most.
TRAINING_DOCUMENTS = 2000
#: Chunks whose responses are held in memory at once.
AT_ONCE = 1024
EPOCHS, BATCH, RATE = 12, 64, 0.01
#: A few documents are gone through more often, up to this number of steps.
LEAST_STEPS = 300
THRESHOLD = 0.3


class QualityModel(NamedTuple):
    """Filter weight by place, byte and filter; weights of means and maxima; bias."""

    filters: np.ndarray
    weights: np.ndarray
    bias: np.ndarray


def chunks(text: bytes) -> np.ndarray:
    """All overlapping chunks of a text as rows of bytes, the last filled with zeros."""
    count = max(1, -(-len(text) // CHUNK))
    padded = np.zeros((count - 1) * CHUNK + CHUNK_BYTES, np.uint8)
    padded[:len(text)] = np.frombuffer(text, np.uint8)[:len(padded)]
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK_BYTES)[::CHUNK]


def responses(filters: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Response of each filter at each place of each chunk."""
    places = CHUNK // STRIDE
    total = np.zeros((len(rows), places, FILTERS), np.float32)
    for i in range(WIDTH):
        total += filters[i].take(rows[:, i:i + CHUNK:STRIDE], axis=0)
    return total


def strongest_responses(filters: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each filter's strongest response in each chunk, 0 at least, and its place."""
    values, places = np.empty((len(rows), FILTERS), np.float32), np.empty((len(rows), FILTERS), np.int64)
    for at in range(0, len(rows), AT_ONCE):
        response = responses(filters, rows[at:at + AT_ONCE])
        best = response.argmax(axis=1)
        places[at:at + AT_ONCE] = best
        values[at:at + AT_ONCE] = np.maximum(np.take_along_axis(response, best[:, None], 1)[:, 0], 0)
    return values, places


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def pooled(strongest: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Mean and maximum over the chunks of each text."""
    sizes = np.diff([*starts, len(strongest)])
    return np.hstack([np.add.reduceat(strongest, starts) / sizes[:, None], np.maximum.reduceat(strongest, starts)])


def train(texts: list[np.ndarray], labels: np.ndarray, seed: int = 7) -> QualityModel:
    """Fit filters and weights to texts given as arrays of chunks, by Adam."""
    draw = np.random.default_rng(seed)
    model = QualityModel(draw.normal(0, 0.1, (WIDTH, 256, FILTERS)).astype(np.float32),
                         draw.normal(0, 0.1, 2 * FILTERS).astype(np.float32), np.zeros(1, np.float32))
    if len(set(labels.tolist())) < 2:  # nothing to tell apart
        share = labels.mean() if len(labels) else 0.5
        return model._replace(weights=model.weights * 0, bias=np.array([np.log((share + 0.01) / (1.01 - share))], np.float32))
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in model]
    step = 0
    for _ in range(max(EPOCHS, LEAST_STEPS * BATCH // len(texts))):
        order = draw.permutation(len(texts))
        for at in range(0, len(order), BATCH):
            chosen = order[at:at + BATCH]
            rows = np.concatenate([texts[i] for i in chosen])
            sizes = np.array([len(texts[i]) for i in chosen])
            starts = np.cumsum(sizes) - sizes
            strongest, best = strongest_responses(model.filters, rows)
            features = pooled(strongest, starts)
            error = (sigmoid(features @ model.weights + model.bias) - labels[chosen]).astype(np.float32) / len(chosen)
            # Back through the means, the maxima and the strongest places.
            text_of = np.repeat(np.arange(len(chosen)), sizes)
            is_top = strongest == features[text_of, FILTERS:]
            back = error[text_of, None] * (model.weights[:FILTERS] / sizes[text_of, None] + model.weights[FILTERS:] * is_top)
            back = np.where(strongest > 0, back, 0)
            slope = np.zeros_like(model.filters)
            chunk, each = np.arange(len(rows))[:, None], np.arange(FILTERS)[None]
            for i in range(WIDTH):
                np.add.at(slope[i], (rows[chunk, best * STRIDE + i], each), back)
            step += 1
            for parameter, gradient, (mean, square) in zip(model, (slope, features.T @ error, error.sum(keepdims=True)), moments):
                mean += 0.1 * (gradient - mean)
                square += 0.01 * (gradient ** 2 - square)
                parameter -= RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return model


def score_texts(model: QualityModel, texts: list[bytes]) -> np.ndarray:
    """Probability of label 1 for each whole text."""
    if not texts:
        return np.empty(0)
    parts = [chunks(text) for text in texts]
    sizes = np.array([len(part) for part in parts])
    rows = np.concatenate(parts)
    strongest = np.concatenate([np.maximum(responses(model.filters, rows[i:i + AT_ONCE]).max(axis=1), 0)
                                for i in range(0, len(rows), AT_ONCE)])
    return sigmoid(pooled(strongest, np.cumsum(sizes) - sizes) @ model.weights + model.bias).astype(np.float64)


def fit(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """A model fitted on at most 2,000 whole documents of each label in
    ``labels(doc_id, label)``. Without any labels, every text gets the same score."""
    def learn(texts: pa.Array, found: np.ndarray) -> QualityModel:
        return train([chunks(text) for text in texts.cast(pa.binary()).to_pylist()], found)

    return trained(training_sample(documents, labels, TRAINING_DOCUMENTS), learn)


def with_quality(documents: DataFrame, model: QualityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add the probability that a text is of good quality. NULL counts as empty;
    an empty text is scored as one blank chunk. Other columns pass through."""
    def compute(texts: pa.Array) -> list[pa.Array]:
        return [pa.array(score_texts(model, texts.cast(pa.binary()).to_pylist()))]

    return with_columns_from_text(documents, text_col, T.StructType([T.StructField(score_col, T.DoubleType())]), compute)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, from labels of four folds in five."""
    documents, labels = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "labels"))
    held_out = fold(F.col("doc_id"), 5) == 0
    model = fit(documents, labels.where(~held_out).select("doc_id", F.col("quality").alias("label")))
    return with_quality(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
