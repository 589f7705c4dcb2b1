"""Token counts of whole texts, for packing and length limits.

Only lengths leave the tasks, never the tokens. A text is split where white
space begins: the vocabulary's pre-tokenizer drops white space and none of its
patterns crosses it, so the pieces' counts add up to the count of the whole
text. Repeated pieces are encoded once, and new ones go to the tokenizer in
batches of about equal bytes.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventpulse.llm.batches import with_columns_from_text

VOCABULARY = "word_bpe_49k.json"
BATCH_BYTES = 1 << 18
#: Distinct pieces remembered by a Python worker before it starts afresh.
REMEMBERED_PIECES = 800_000
#: Marks that are a piece of their own after a letter.
MARKS = tuple(".,;:!?")
TOKEN_LIMIT = 2048


def vocabulary_path(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class PieceCounter:
    """Counts tokens of texts with one loaded tokenizer."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, int] = {}

    def learn(self, pieces: list[str]) -> None:
        """Count the tokens of new pieces. The vocabulary folds case and cuts
        punctuation from letters, so ``Word,`` counts as ``word`` and ``,``."""
        stems = {piece: (piece[:-1].lower(), piece[-1]) for piece in pieces
                 if piece.isascii() and piece[-1:] in MARKS and piece[:-1].isalpha()}
        folded = {piece: piece.lower() if piece.isascii() else piece for piece in pieces if piece not in stems}
        self._encode_balanced(list({*folded.values(), *chain.from_iterable(stems.values())}.difference(self.known)))
        known = self.known
        known.update({piece: known[low] for piece, low in folded.items()})
        known.update({piece: known[stem] + known[mark] for piece, (stem, mark) in stems.items()})

    def _encode_balanced(self, pieces: list[str]) -> None:
        """Hand pieces to the tokenizer in batches of about ``BATCH_BYTES``."""
        part = np.cumsum([len(piece) for piece in pieces]) // BATCH_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(pieces)]
        for start, end in zip(cuts, cuts[1:]):
            self._encode(pieces[start:end])

    def _encode(self, batch: list[str]) -> None:
        tokens = self.tokenizer.encode(batch, is_pretokenized=True, add_special_tokens=False).word_ids
        self.known.update(zip(batch, np.bincount(np.array(tokens, np.int64), minlength=len(batch)).tolist()))

    def count(self, texts: list[str]) -> list[int]:
        split = [text.replace("\n", " ").split(" ") for text in texts]
        if len(self.known) > REMEMBERED_PIECES:
            self.known.clear()
        self.learn(list(set().union(*split).difference(self.known)))
        known = self.known.__getitem__
        return [sum(map(known, pieces)) for pieces in split]


@lru_cache(maxsize=2)
def _counter(path: str) -> PieceCounter:
    return PieceCounter(path)


def with_token_counts(table: DataFrame, text_col: str, vocabulary: str, count_col: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of each whole text.

    The vocabulary must drop white space before encoding, as word-level BPE
    files do. NULL and empty texts have 0 tokens. Special tokens are not added;
    their strings inside a text count as the tokenizer treats them by default.
    Other columns pass through; one named ``count_col`` is replaced.
    """
    def compute(texts: pa.Array) -> list[pa.Array]:
        return [pa.array(_counter(vocabulary).count(texts.to_pylist()), pa.int64())]

    return with_columns_from_text(table, text_col, T.StructType([T.StructField(count_col, T.LongType())]), compute)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 2048 tokens."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    sized = documents.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return (with_token_counts(sized, "text", vocabulary_path(VOCABULARY))
            .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit")))
