"""Encoding and decoding with a SentencePiece vocabulary of merge type.

A text becomes a row of characters. An agenda holds every adjacent pair whose
joined text is a piece of the vocabulary; the pair with the best score, the
leftmost on a tie, is joined first, and its new neighbours enter the agenda.
Characters outside the vocabulary become their UTF-8 bytes.

No piece has the space mark after another character, so words that begin with
the mark are encoded apart, each distinct word once. Every new word is also
encoded by the sentencepiece library, a batch at a time, and a difference
stops the job: ids that do not match the library are worth nothing to a model.
"""

from __future__ import annotations

import heapq
import re
from bisect import bisect
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventpulse.llm.batches import slices_by_bytes, with_columns_from_text
from eventpulse.llm.token_counts import vocabulary_path

VOCABULARY = "piece_bpe_32k.model"
SPACE = "▁"
#: Memory for words and their ids in a Python worker before it starts afresh, and
#: what the two take besides their characters.
REMEMBERED_BYTES, WORD_BYTES = 128 << 20, 200
#: Words up to this length are encoded together, this many at a time.
SHORT_WORD = 24
WORDS_AT_ONCE = 20_000
#: Rank of a pair that no piece joins.
NEVER = np.iinfo(np.int32).max
#: Piece types of the vocabulary format.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, BYTE = 1, 2, 3, 4, 6


class PieceCodec:
    """Encodes and decodes with one loaded vocabulary."""

    def __init__(self, path: str):
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2

        self.library = sentencepiece.SentencePieceProcessor(model_file=path)
        with open(path, "rb") as file:
            model = sentencepiece_model_pb2.ModelProto.FromString(file.read())
        kinds = {piece.type for piece in model.pieces}
        rules = model.normalizer_spec
        if (model.trainer_spec.model_type != 2 or BYTE not in kinds or USER_DEFINED in kinds
                or rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix):
            raise ValueError(f"{path}: not a merge vocabulary with byte fallback and unchanged text")
        self.ids = {p.piece: i for i, p in enumerate(model.pieces) if p.type == NORMAL}
        self.scores = {p.piece: p.score for p in model.pieces if p.type == NORMAL}
        if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.ids):
            raise ValueError(f"{path}: a piece goes on after a space")
        self.bytes = {int(p.piece[1:-1], 16): i for i, p in enumerate(model.pieces) if p.type == BYTE}
        self.begin, self.end = self.library.bos_id(), self.library.eos_id()
        if any("\n" in piece and piece != "\n" for piece in self.ids):
            raise ValueError(f"{path}: a piece goes on after a line break")
        self.words = re.compile(rf"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+")
        self.plain = {i: p.piece.replace(SPACE, " ").encode() for i, p in enumerate(model.pieces) if p.type == NORMAL}
        self.plain |= {i: bytes([value]) for value, i in self.bytes.items()}
        self.plain |= {i: b"" for i, p in enumerate(model.pieces) if p.type == CONTROL}
        self.plain |= {i: " ⁇ ".encode() for i, p in enumerate(model.pieces) if p.type == UNKNOWN}
        self.known: dict[str, bytes] = {}
        self.held = 0
        self._number_pairs()

    def _number_pairs(self) -> None:
        """Numbers for symbols, and for each pair of symbols that a piece joins
        its rank by score and the number of the joined symbol."""
        singles = {char for piece in self.ids for char in piece}
        self.symbols = sorted(singles | set(self.ids), key=lambda s: (len(s), s))
        number = {symbol: i for i, symbol in enumerate(self.symbols)}
        self.symbol_of_char = np.full(0x110000, -1, np.int32)
        for char in singles:
            self.symbol_of_char[ord(char)] = number[char]
        self.symbol_ids = np.array([self.ids.get(symbol, -1) for symbol in self.symbols], np.int32)
        ranks = {score: i for i, score in enumerate(sorted(set(self.scores.values()), reverse=True))}
        pairs = sorted((number[piece[:cut]] * len(number) + number[piece[cut:]], ranks[self.scores[piece]], number[piece])
                       for piece in self.ids for cut in range(1, len(piece))
                       if piece[:cut] in number and piece[cut:] in number)
        self.pair_keys, self.pair_ranks, self.pair_joined = np.array(pairs, np.int64).T.copy()

    def _agenda(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and joined symbol of pairs; NEVER where no piece joins them."""
        key = np.where((left < 0) | (right < 0), -1, left.astype(np.int64) * len(self.symbols) + right)
        at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        found = self.pair_keys[at] == key
        return np.where(found, self.pair_ranks[at], NEVER).astype(np.int32), self.pair_joined[at].astype(np.int32)

    def encode_short_words(self, words: list[str]) -> list[bytes | None]:
        """Ids of many short words at once: each row of a matrix is the agenda
        of one word, and a step joins the best pair of every word. None for a
        word with a character that is no piece."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        columns = np.arange(max(2, lengths.max()))
        row = np.full((len(words), len(columns)), -1, np.int32)
        row[columns < lengths[:, None]] = self.symbol_of_char[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
        left = np.arange(len(words))
        done = row.copy()
        rank, joined = self._agenda(row[:, :-1], row[:, 1:])
        while len(left):
            best = rank.argmin(axis=1)
            each = np.arange(len(left))
            more = rank[each, best] != NEVER
            done[left[~more]] = row[~more]
            left, row, rank, joined, best = left[more], row[more], rank[more], joined[more], best[more]
            each = each[:len(left)]
            symbol = joined[each, best]
            for grid, empty in ((row, -1), (rank, NEVER), (joined, 0)):
                moved = np.column_stack([grid[:, 1:], np.full(len(grid), empty, np.int32)])
                np.copyto(grid, moved, where=columns[:grid.shape[1]] > best[:, None])
            row[each, best] = symbol
            last = rank.shape[1] - 1
            beyond = np.where(best < last + 1, row[each, np.minimum(best + 1, last + 1)], -1)
            rank[each, best], joined[each, best] = self._agenda(symbol, beyond)
            inner = best > 0
            at = each[inner], best[inner] - 1
            rank[at], joined[at] = self._agenda(row[at], symbol[inner])
        ids = np.where(done >= 0, self.symbol_ids[done], -1)
        sizes = (ids >= 0).sum(axis=1)
        known = (self.symbol_of_char[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)] >= 0)
        whole = np.logical_and.reduceat(known, np.cumsum(lengths) - lengths) & (sizes == (done >= 0).sum(axis=1))
        flat, ends = ids[ids >= 0].astype("<i4").tobytes(), np.cumsum(sizes) * 4
        return [flat[end - 4 * size:end] if good else None
                for good, size, end in zip(whole.tolist(), sizes.tolist(), ends.tolist())]

    def encode_word(self, word: str) -> list[int]:
        """Ids of a text by joining its best-scored adjacent pairs first."""
        if word in self.ids and len(word) == 1:
            return [self.ids[word]]
        scores = self.scores
        parts: list[str | None] = list(word)
        before = list(range(-1, len(parts) - 1))
        after = [*range(1, len(parts)), -1]
        agenda = [(-scores[pair], i, pair) for i in range(len(parts) - 1) if (pair := word[i:i + 2]) in scores]
        heapq.heapify(agenda)
        while agenda:
            _, left, joined = heapq.heappop(agenda)
            right = after[left] if parts[left] is not None else -1
            if right < 0 or len(parts[left]) + len(parts[right]) != len(joined):
                continue  # one of the two has since been joined to another
            parts[left], parts[right] = joined, None
            after[left] = beyond = after[right]
            if beyond >= 0:
                before[beyond] = left
                if (pair := joined + parts[beyond]) in scores:
                    heapq.heappush(agenda, (-scores[pair], left, pair))
            if (ahead := before[left]) >= 0 and (pair := parts[ahead] + joined) in scores:
                heapq.heappush(agenda, (-scores[pair], ahead, pair))
        out: list[int] = []
        for part in parts:
            if part is not None:
                known = self.ids.get(part)
                out.extend([known] if known is not None else [self.bytes[b] for b in part.encode()])
        return out

    def learn(self, words: list[str]) -> None:
        """Encode new words and hold them against the library."""
        if not words:
            return
        words = sorted(words, key=len)
        short = bisect(words, SHORT_WORD, key=len)
        own = [ids for start in range(0, short, WORDS_AT_ONCE)
               for ids in self.encode_short_words(words[start:min(short, start + WORDS_AT_ONCE)])]
        own += [None] * (len(words) - short)
        own = [np.array(self.encode_word(word), "<i4").tobytes() if ids is None else ids for word, ids in zip(words, own)]
        # The library puts a space mark before every text. After a line break
        # it stays a piece of its own, so that the word itself starts afresh.
        line_break = np.array(self.library.encode("\n", num_threads=1), "<i4").tobytes()
        for start in range(0, len(words), WORDS_AT_ONCE):
            some = slice(start, start + WORDS_AT_ONCE)
            expected = self.library.encode(["\n" + word for word in words[some]], num_threads=1)
            if np.fromiter(chain.from_iterable(expected), "<i4").tobytes() != b"".join(line_break + ids for ids in own[some]):
                raise ValueError(f"ids differ from the library's among {words[some][:3]!r} and the words after them")
        self.known.update(zip(words, own))
        self.held += sum(map(len, words)) + sum(map(len, own)) + WORD_BYTES * len(words)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text with begin and end, as little-endian 32-bit integers."""
        split = [self.words.findall(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
        if self.held > REMEMBERED_BYTES:
            self.known.clear()
            self.held = 0
        self.learn(list(set().union(*split).difference(self.known)))
        known = self.known.__getitem__
        begin, end = (np.array([i], "<i4").tobytes() for i in (self.begin, self.end))
        return [b"".join((begin, *map(known, words), end)) for words in split]

    def decode(self, ids: list[int]) -> str:
        """Text of ids; the space that encoding put first is taken off again."""
        text = b"".join(map(self.plain.__getitem__, ids))
        return text.decode("utf-8", "replace").removeprefix(" ")


@lru_cache(maxsize=2)
def _codec(path: str) -> PieceCodec:
    return PieceCodec(path)


def _lists(rows: list[bytes]) -> pa.Array:
    offsets = np.cumsum([0, *(len(row) // 4 for row in rows)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(rows), "<i4")))


def encode_texts(table: DataFrame, text_col: str, vocabulary: str, ids_col: str = "token_ids") -> DataFrame:
    """Add the ids of each whole text, begin and end included.

    NULL counts as the empty text, whose ids are begin and end alone. Other
    columns pass through; one named ``ids_col`` is replaced.
    """
    def compute(texts: pa.Array) -> list[pa.Array]:
        return [_lists(_codec(vocabulary).encode(texts.to_pylist()))]

    field = T.StructField(ids_col, T.ArrayType(T.IntegerType(), True))
    return with_columns_from_text(table, text_col, T.StructType([field]), compute)


def decode_ids(table: DataFrame, ids_col: str, vocabulary: str, text_col: str = "decoded_text") -> DataFrame:
    """Add the text of each row's ids. NULL ids give an empty text. Other
    columns pass through; one named ``text_col`` is replaced."""
    kept = [f for f in table.schema.fields if f.name.lower() != text_col.lower()]
    at = [f.name for f in kept].index(ids_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(at)
            texts = [_codec(vocabulary).decode(row.values.to_numpy().tolist() if row.is_valid else []) for row in ids]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             [*batch.schema.names, text_col])

    schema = T.StructType([*kept, T.StructField(text_col, T.StringType())])
    return table.select(*[F.col(f"`{f.name}`") for f in kept]).mapInArrow(run, schema)


ROUND_TRIP_FIELDS = T.StructType([T.StructField("n_tokens", T.LongType()), T.StructField("ids_sha256", T.StringType()),
                                  T.StructField("decoded_sha256", T.StringType())])


def with_round_trips(table: DataFrame, text_col: str, vocabulary: str) -> DataFrame:
    """Add the number of ids of each whole text, the SHA-256 of the ids as
    little-endian unsigned 32-bit integers, and that of the text they decode to.

    A slice of texts is encoded, decoded and hashed at once, so neither ids nor
    decoded texts leave the Python worker. Columns of the same names are replaced."""
    def compute(texts: pa.Array) -> list[pa.Array]:
        codec, counts, ids, decoded = _codec(vocabulary), [], [], []
        for row in codec.encode(texts.to_pylist()):
            counts.append(len(row) // 4)
            ids.append(sha256(row).hexdigest())
            decoded.append(sha256(codec.decode(np.frombuffer(row, "<i4").tolist()).encode()).hexdigest())
        return [pa.array(counts, pa.int64()), pa.array(ids, pa.string()), pa.array(decoded, pa.string())]

    return with_columns_from_text(table, text_col, ROUND_TRIP_FIELDS, compute)


def document_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the number and digest of its ids and the digest of the text
    that they decode to, for comparing a corpus with another encoder's output."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return with_round_trips(documents, "text", vocabulary_path(VOCABULARY)).select("doc_id", *ROUND_TRIP_FIELDS.names)
