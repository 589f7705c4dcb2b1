"""A bidirectional recurrent network that finds toxic passages in long texts.

Overlapping windows cover all words of a text. A word enters as the sum of an
embedding of its own and the mean of embeddings of its character runs, so that
unseen forms of a known insult are recognised. Gated recurrent units read each
window in both directions, attention weighs their states, and the worst window
gives the text's score. Training and scoring use numpy alone.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventpulse.llm.batches import with_columns_from_text
from eventpulse.llm.labelled import fold, trained, training_sample
from eventpulse.llm.text_quality import sigmoid
from eventpulse.llm.word_hashes import PRIME, WHITE_SPACE, Words, mixed, word_hashes

WINDOW, STEP = 32, 24
HIDDEN, INPUT = 12, 16
TABLE = 1 << 15
#: A word is read as all its runs of so many bytes. One with more runs than
#: ``RUNS`` enters as several inputs, which together hold every run.
RUN, RUNS = 4, 29
SEPARATORS = WHITE_SPACE + b".,;:!?\"()[]|"
#: Documents of each label that a model is fitted on at most.
TRAINING_DOCUMENTS = 1200
EPOCHS, BATCH, RATE = 12, 256, 0.01
#: For so many rounds a third of a toxic text's windows is learned from, then fewer.
FIRST_EPOCHS = 3
THRESHOLD = 0.7

Model = dict[str, np.ndarray]


def new_model(draw: np.random.Generator) -> Model:
    """Random weights: tables of words and character runs, one recurrent unit
    for each direction, attention and output."""
    shapes = {"words": (TABLE, INPUT), "runs": (TABLE, INPUT), "attention": (2 * HIDDEN,), "output": (2 * HIDDEN,)}
    shapes |= {f"{kind}{way}": (size, 3 * HIDDEN) for way in (0, 1) for kind, size in (("input", INPUT), ("state", HIDDEN))}
    model = {name: draw.normal(0, {"words": 0.001, "runs": 0.05}.get(name, 0.3), shape).astype(np.float32) for name, shape in shapes.items()}
    return model | {"bias": np.zeros(1, np.float32)}


def in_pieces(words: Words) -> Words:
    """The words with long ones cut into overlapping pieces, so that texts
    written without spaces are read to their end."""
    each = np.maximum(1, -(-(words.end - words.begin - RUN + 1) // RUNS))
    before = np.concatenate([[0], np.cumsum(each)])
    place = np.arange(before[-1]) - np.repeat(before[:-1], each)
    begin = np.repeat(words.begin, each) + place * RUNS
    end = np.minimum(begin + RUNS + RUN - 1, np.repeat(words.end, each))
    hashes = np.repeat(words.hashes, each)
    hashes = np.where(place > 0, mixed(hashes + place.astype(np.uint64) * PRIME), hashes)
    return Words(hashes, before[words.first], words.data, begin, end)


def word_features(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each distinct word its row in the word table and its rows in the run
    table (-1 for none); for each word of the texts its number among the distinct."""
    hashes, at, number = np.unique(words.hashes, return_index=True, return_inverse=True)
    begin, end = words.begin[at], words.end[at]
    runs = np.full((len(hashes), RUNS), -1, np.int32)
    for i in range(RUNS):
        there = np.flatnonzero(begin + i + RUN <= end) if i else np.arange(len(hashes))  # a short word is one run
        code = np.full(len(there), 1 if i == 0 else 2, np.uint64)
        for k in range(RUN):
            place = begin[there] + i + k
            byte = np.where(place < end[there], words.data[np.minimum(place, len(words.data) - 1)], 0)
            byte = np.where((byte >= 65) & (byte <= 90), byte + 32, byte)
            code = code * np.uint64(257) + byte.astype(np.uint64)
        runs[there, i] = mixed(code) % np.uint64(TABLE)
    return (hashes % np.uint64(TABLE)).astype(np.int64), runs, number


def inputs(model: Model, own: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """Input vector of each distinct word, and a row of zeros for padding."""
    share = (1 / np.maximum((runs >= 0).sum(axis=1), 1)).astype(np.float32)[:, None]
    total = np.vstack([model["words"][own], np.zeros((1, INPUT), np.float32)])
    for i in range(RUNS):
        there = np.flatnonzero(runs[:, i] >= 0)
        total[there] += model["runs"][runs[there, i]] * share[there]
    return total


def windows(first: np.ndarray, number: np.ndarray, padding: int) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers of all windows, one row each, and each text's first window."""
    counts = np.diff(first)
    each = 1 + np.maximum(0, -(-(counts - WINDOW) // STEP))
    starts = np.cumsum(each) - each
    text = np.repeat(np.arange(len(counts)), each)
    place = ((np.arange(each.sum()) - starts[text]) * STEP)[:, None] + np.arange(WINDOW)
    inside = place < counts[text][:, None]
    rows = np.full(place.shape, padding, np.int64)
    rows[inside] = number[(first[text][:, None] + place)[inside]]
    return rows, starts


def forward(model: Model, vectors: np.ndarray, rows: np.ndarray, keep: bool = False):
    """Logit of each window; with ``keep`` also what ``backward`` needs."""
    count, padding = len(rows), len(vectors) - 1
    states = np.zeros((WINDOW, count, 2 * HIDDEN), np.float32)
    trace = []
    for way in (0, 1):
        gates = vectors @ model[f"input{way}"]
        h = np.zeros((count, HIDDEN), np.float32)
        for t in range(WINDOW)[::-1 if way else 1]:
            x, u = gates[rows[:, t]], h @ model[f"state{way}"]
            both = sigmoid(x[:, :2 * HIDDEN] + u[:, :2 * HIDDEN])
            update, reset = both[:, :HIDDEN], both[:, HIDDEN:]
            new = np.tanh(x[:, 2 * HIDDEN:] + reset * u[:, 2 * HIDDEN:])
            if keep:
                trace.append((way, t, h, update, reset, new, u[:, 2 * HIDDEN:]))
            h = new + update * (h - new)
            states[t, :, way * HIDDEN:(way + 1) * HIDDEN] = h
    weight = np.exp(np.clip(states @ model["attention"], -30, 30)) * (rows.T != padding)
    weight = weight / np.maximum(weight.sum(axis=0), 1e-9)
    context = (states * weight[..., None]).sum(axis=0)
    logit = context @ model["output"] + model["bias"]
    return (logit, states, weight, context, trace) if keep else logit


def backward(model: Model, vectors: np.ndarray, rows: np.ndarray, labels: np.ndarray) -> tuple[Model, np.ndarray]:
    """Gradients of the mean log loss, for the weights and for the input vectors."""
    logit, states, weight, context, trace = forward(model, vectors, rows, keep=True)
    error = ((sigmoid(logit) - labels) / len(rows)).astype(np.float32)
    slope = {name: np.zeros_like(value) for name, value in model.items() if name not in ("words", "runs")}
    slope["bias"][0] = error.sum()
    slope["output"] = context.T @ error
    inner = states @ model["output"] - context @ model["output"]
    pull = weight * inner * error
    slope["attention"] = np.einsum("tn,tnh->h", pull, states)
    back = (weight * error)[..., None] * model["output"] + pull[..., None] * model["attention"]
    on_inputs = np.zeros_like(vectors)
    carried = {way: np.zeros((len(rows), HIDDEN), np.float32) for way in (0, 1)}
    for way, t, before, update, reset, new, u in reversed(trace):
        dh = carried[way] + back[t, :, way * HIDDEN:(way + 1) * HIDDEN]
        d_new = dh * (1 - update) * (1 - new ** 2)
        d_update = dh * (before - new) * update * (1 - update)
        d_reset = d_new * u * reset * (1 - reset)
        d_x, d_u = np.hstack([d_update, d_reset, d_new]), np.hstack([d_update, d_reset, d_new * reset])
        slope[f"state{way}"] += before.T @ d_u
        slope[f"input{way}"] += vectors[rows[:, t]].T @ d_x
        np.add.at(on_inputs, rows[:, t], d_x @ model[f"input{way}"].T)
        carried[way] = dh * update + d_u @ model[f"state{way}"].T
    return slope, on_inputs


def train(texts: pa.Array, labels: np.ndarray, seed: int = 7) -> Model:
    """Fit a model to whole texts and their labels.

    Only some windows of a toxic text are toxic. Each round scores all windows
    and learns label 1 from the worst of each toxic text, and label 0 from the
    worst and some others of each clean one.
    """
    draw = np.random.default_rng(seed)
    model = new_model(draw)
    if len(set(labels.tolist())) < 2:  # nothing to tell apart
        share = labels.mean() if len(labels) else 0.0
        return model | {"output": model["output"] * 0, "bias": np.array([np.log((share + 0.01) / (1.01 - share))], np.float32)}
    words = in_pieces(word_hashes(texts, SEPARATORS))
    own, runs, number = word_features(words)
    rows, starts = windows(words.first, number, len(own))
    windows_of = np.split(np.arange(len(rows)), starts[1:])
    moments = {name: (np.zeros_like(value), np.zeros_like(value)) for name, value in model.items()}
    step = 0
    for epoch in range(EPOCHS):
        vectors = inputs(model, own, runs)
        scores = np.concatenate([forward(model, vectors, rows[at:at + 4096]) for at in range(0, len(rows), 4096)])
        chosen, wanted = [], []
        for of, label in zip(windows_of, labels):
            worst = of[np.argsort(-scores[of], kind="stable")]
            toxic = max(1, len(of) // (3 if epoch < FIRST_EPOCHS else 12))
            some = worst[:toxic] if label else np.unique([*worst[:4], draw.choice(of)])
            chosen.append(some)
            wanted.append(np.full(len(some), label, np.float32))
        chosen, wanted = np.concatenate(chosen), np.concatenate(wanted)
        order = draw.permutation(len(chosen))
        for at in range(0, len(order), BATCH):
            some = order[at:at + BATCH]
            used, local = np.unique(rows[chosen[some]], return_inverse=True)
            used = used[used < len(own)]
            slope, on_inputs = backward(model, inputs(model, own[used], runs[used]), local.reshape(-1, WINDOW), wanted[some])
            on_inputs = on_inputs[:len(used)]
            slope |= {"words": np.zeros_like(model["words"]), "runs": np.zeros_like(model["runs"])}
            np.add.at(slope["words"], own[used], on_inputs)
            there = runs[used] >= 0
            text, run = np.nonzero(there)
            np.add.at(slope["runs"], runs[used][there], on_inputs[text] / there.sum(axis=1)[text, None])
            step += 1
            for name, (mean, square) in moments.items():
                mean += 0.1 * (slope[name] - mean)
                square += 0.01 * (slope[name] ** 2 - square)
                model[name] -= RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)
    return model


def score_texts(model: Model, texts: pa.Array) -> np.ndarray:
    """Probability that each whole text is toxic, from all of its windows."""
    words = in_pieces(word_hashes(texts, SEPARATORS))
    own, runs, number = word_features(words)
    rows, starts = windows(words.first, number, len(own))
    vectors = inputs(model, own, runs)
    logits = np.concatenate([forward(model, vectors, rows[at:at + 4096]) for at in range(0, len(rows), 4096)])
    return sigmoid(np.maximum.reduceat(logits, starts)).astype(np.float64)


def calibrated(texts: pa.Array, labels: np.ndarray) -> Model:
    """A model trained on five texts in six, whose bias puts the threshold in the
    middle between the clean and the toxic texts among the others."""
    apart = np.arange(len(labels)) % 6 == 0
    model = train(texts.filter(pa.array(~apart)), labels[~apart])
    if len(set(labels[apart].tolist())) == 2 and model["output"].any():
        scores = np.clip(score_texts(model, texts.filter(pa.array(apart))), 1e-12, 1 - 1e-12)
        logits = np.log(scores / (1 - scores))
        clean, toxic = np.quantile(logits[labels[apart] == 0], 0.995), np.quantile(logits[labels[apart] == 1], 0.01)
        model["bias"] += np.float32(np.log(THRESHOLD / (1 - THRESHOLD)) - (clean + toxic) / 2)
    return model


def fit(documents: DataFrame, labels: DataFrame) -> Model:
    """A model fitted on at most 1,200 whole documents of each label in
    ``labels(doc_id, label)``. Without any labels, every text gets the same low score."""
    return trained(training_sample(documents, labels, TRAINING_DOCUMENTS), calibrated)


def with_toxicity(documents: DataFrame, model: Model, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add the probability that a text is toxic. NULL and blank texts are scored
    as a window without words. Other columns pass through."""
    return with_columns_from_text(documents, text_col, T.StructType([T.StructField(score_col, T.DoubleType())]),
                                  lambda texts: [pa.array(score_texts(model, texts))])


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, from labels of two folds in three."""
    documents, labels = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "labels"))
    held_out = fold(F.col("doc_id"), 3) == 1
    model = fit(documents, labels.where(~held_out).select("doc_id", F.col("toxic").alias("label")))
    return with_toxicity(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
