"""Hashes of words and word sequences, computed for many documents at once.

Texts arrive as Arrow string columns.  The bytes of several documents are
hashed together with numpy, so the cost per word is a few array operations
instead of a Python call.  Hashes have 64 bits and the same value in every
process.  A document is never cut: pieces of a column hold whole documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECE_BYTES = 1 << 20  # documents are gathered up to about this many bytes
BUCKETS = 1 << 16      # word counts are kept in so many hashed buckets

WHITE_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_code = np.arange(256)
#: Everything in ASCII but letters and digits; bytes of longer characters count as letters.
PUNCTUATION = (_code < 128) & ~np.isin(_code, np.frombuffer(
    b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", np.uint8))

_draw = np.random.default_rng(20240229)
_BYTE_VALUE = _draw.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_M1, _M2, _M3 = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * _M2
    x = (x ^ (x >> np.uint64(27))) * _M3
    return x ^ (x >> np.uint64(31))


def join_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of two sequences put together, from the hashes of both."""
    x = left * _M1 + right
    return (x ^ (x >> np.uint64(32))) * _M2


class Words(NamedTuple):
    """Words of a run of documents: ``first[i]:first[i + 1]`` are those of document i."""

    hashes: np.ndarray
    first: np.ndarray

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all sequences of ``length`` words, and whether each stays in one document.

        The hash of a sequence is built from those of its two halves, which overlap
        unless its length is a power of two.
        """
        h, size = self.hashes, 1
        while size < length and len(h):
            step = min(size, length - size)
            h, size = join_hashes(h[:-step] if step else h, h[step:]), size + step
        if not len(h):
            return h, np.zeros(0, bool)
        last = np.repeat(self.first[1:], np.diff(self.first))[:len(h)]
        return h, np.arange(len(h)) + length <= last


def hash_words(data: np.ndarray, offsets: np.ndarray, lower: bool = False,
               separators: np.ndarray = WHITE_SPACE) -> Words:
    """Words of documents whose bytes lie one after the other in ``data``."""
    value = _BYTE_VALUE.copy()
    if lower:
        value[65:91] = value[97:123]
    value[separators] = 0
    gap = separators[data]
    before = np.empty(len(data), bool)
    before[1:] = gap[:-1]
    before[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(before & ~gap)
    if not len(starts):
        return Words(np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64))
    # Place of each byte in its word; what stands before the first word is left out.
    place = np.arange(starts[0], len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))
    word_end = np.flatnonzero(gap[starts[0]:])
    place[word_end] = 0
    power = np.multiply.accumulate(np.full(int(place.max()) + 1, _M1))
    hashes = mix(np.add.reduceat(value[data[starts[0]:]] * power[place], starts - starts[0]))
    return Words(hashes, np.searchsorted(starts, offsets))


class Piece(NamedTuple):
    """Rows ``lo:hi`` of a column, with the bytes of their texts."""

    lo: int
    hi: int
    data: np.ndarray
    offsets: np.ndarray

    def text(self, i: int) -> bytes:
        return self.data[self.offsets[i]:self.offsets[i + 1]].tobytes()


def pieces(texts: pa.Array, size: int = PIECE_BYTES) -> Iterator[Piece]:
    """Cut a string column into runs of whole documents; null counts as an empty text."""
    texts = pc.fill_null(texts, "").cast(pa.binary() if texts.type == pa.string() else pa.large_binary())
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    lo = 0
    while lo < len(texts):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + size, "right")) - 1)
        hi = min(hi, len(texts))
        yield Piece(lo, hi, data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo])
        lo = hi


def lists(values: np.ndarray, lengths: np.ndarray, kind: pa.DataType) -> pa.Array:
    """An Arrow column of lists from their joined values and their lengths."""
    offsets = np.zeros(len(lengths) + 1, np.int32)
    np.cumsum(lengths, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))


def word_weights(docs: DataFrame, text: str, separators: np.ndarray = WHITE_SPACE) -> np.ndarray:
    """Rarity class of every word bucket: the bits of its count over all documents (64 KB)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for piece in pieces(batch.column(0)):
                words = hash_words(piece.data, piece.offsets, True, separators).hashes
                total += np.bincount((words % np.uint64(BUCKETS)).astype(np.int64), minlength=BUCKETS)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array(total[seen])], ["bucket", "n"])

    counts = (docs.select(F.col(text)).mapInArrow(count, "bucket int, n long")
              .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())
    weights = np.zeros(BUCKETS, np.uint8)
    weights[counts["bucket"]] = np.ceil(np.log2(counts["n"].to_numpy(dtype=float) + 1))
    return weights


def gram_loads(words: Words, n: int, weights: np.ndarray) -> np.ndarray:
    """How common the words of each n-gram are: their rarity classes summed, 127 at most."""
    load = weights[(words.hashes % np.uint64(BUCKETS)).astype(np.int64)].astype(np.uint64)
    return np.minimum(np.lib.stride_tricks.sliding_window_view(load, n).sum(axis=1, dtype=np.uint64), np.uint64(127))
