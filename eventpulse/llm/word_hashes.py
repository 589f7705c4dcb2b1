"""Hashes of all words of many texts at once, computed on their bytes.

A running sum of table[byte] * p**position gives any word's hash as the
difference of two sums, so a batch costs a few array operations whatever its
number of words.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

PRIME = np.uint64(0x9E3779B97F4A7C15)  # odd, so that it has an inverse modulo 2**64
INVERSE = np.uint64(pow(int(PRIME), -1, 1 << 64))
WHITE_SPACE = b" \t\n\x0b\x0c\r"
BLOCK_BYTES = 1 << 20


class Words(NamedTuple):
    """Hash of each word, and the index of each text's first word (one more at
    the end). Where known, also the bytes of all texts and each word's place in them."""

    hashes: np.ndarray
    first: np.ndarray
    data: np.ndarray = np.empty(0, np.uint8)
    begin: np.ndarray = np.empty(0, np.int64)
    end: np.ndarray = np.empty(0, np.int64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all their bits look random."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=4)
def byte_values(separators: bytes, fold_case: bool = True) -> np.ndarray:
    """A random value for each byte, A-Z as a-z if folded; 0 for separators."""
    values = mixed(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
    if fold_case:
        values[65:91] = values[97:123]
    values[list(separators)] = 0
    return values


@lru_cache(maxsize=1)
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(count, PRIME), np.full(count, INVERSE)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def _block(values: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First bytes, ends and hashes of the words in a block; ``starts`` are the
    positions where a text begins, which ends the word before."""
    inside = values != 0
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    opens[starts] = inside[starts]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:] | opens[1:]
    up, down = _powers(max(BLOCK_BYTES, 1 << (len(values) - 1).bit_length()))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:len(values)], out=sums[1:])
    begin, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return begin, end, mixed((sums[end] - sums[begin]) * down[begin])


def word_hashes(texts: pa.Array, separators: bytes = WHITE_SPACE, fold_case: bool = True) -> Words:
    """Words of texts without NULLs: runs of bytes that are no separators, A-Z
    taken as a-z unless told otherwise."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    table, at, begins, ends, hashes = byte_values(separators, fold_case), 0, [], [], []
    while at < len(data):
        end = min(at + BLOCK_BYTES, len(data))
        values = table[data[at:end]]
        while end < len(data) and not len(gaps := np.flatnonzero(values == 0)):
            end = min(end + (end - at), len(data))  # a word longer than the block
            values = table[data[at:end]]
        if end < len(data):
            end = at + int(gaps[-1]) + 1
            values = values[:end - at]
        inner = offsets[np.searchsorted(offsets, at):np.searchsorted(offsets, end)] - at
        begin, stop, found = _block(values, inner)
        begins.append(begin + at)
        ends.append(stop + at)
        hashes.append(found)
        at = end
    if not begins:
        return Words(np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64))
    begin = np.concatenate(begins)
    return Words(np.concatenate(hashes), np.searchsorted(begin, offsets), data, begin, np.concatenate(ends))


def shingles(words: Words, size: int) -> Words:
    """Hashes of each text's runs of ``size`` words, as many as there are; of a
    text with fewer words, its whole sequence as one."""
    counts = np.diff(words.first)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(runs)])
    start = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], runs)
    room = np.repeat(np.minimum(counts, size), runs)
    total = np.zeros(first[-1], np.uint64)
    for place in range(size):
        there = room > place
        total[there] = mixed(total[there] + PRIME) + words.hashes[start[there] + place]
    return Words(mixed(total), first)


def distinct_sets(found: Words) -> list[np.ndarray]:
    """The sorted distinct hashes of each text."""
    return [np.unique(found.hashes[start:end]) for start, end in zip(found.first, found.first[1:])]
