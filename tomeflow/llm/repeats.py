"""Removal of word sequences that an earlier document already has.

A window is a run of ``window`` words.  Comparing all of them at once would
move every word of the corpus, so lengths double: of each window only one
short piece is looked up first, the same piece in every copy of that window
(the one with the smallest hash).  Where it stands in one document alone, so
do the windows around it, and they are settled.  The others are looked up at
twice the length, and so on up to the whole window, or until none is left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tomeflow.llm.words import Words, hash_words, lists, pieces
from tomeflow.session import drop_stored, fresh_work_dir, store

NOTHING = hashlib.sha256(b"").hexdigest()


def lengths(window: int, first: int) -> list[int]:
    """Lengths to look up: doubled from ``first`` or a little less, the last being the window."""
    out = [window]
    while out[0] > first:
        out.insert(0, (out[0] + 1) // 2)
    return out


def sliding(choose: np.ufunc, values: np.ndarray, span: int) -> np.ndarray:
    """Smallest or largest of each ``span`` values in a row, by doubling the span looked at."""
    seen = 1
    while seen < span:
        step = min(seen, span - seen)
        values, seen = choose(values[:-step], values[step:]), seen + step
    return values


def chosen_pieces(words: Words, length: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each window's chosen piece (0 where the window leaves its document), and all pieces' hashes."""
    hashes, _ = words.windows(length)
    _, fits = words.windows(window)
    if not len(fits):
        return np.zeros(0, np.uint64), hashes
    return np.where(fits, sliding(np.minimum, hashes, window - length + 1), 0), hashes


def repeated(rows: DataFrame, key: str, path: str, earlier: bool = False) -> DataFrame:
    """Rows whose key stands in several documents, or with ``earlier`` in one with a smaller id.

    The repeated keys are stored under ``path`` first: the join then has plain shuffles on
    both sides, and Spark can split the rows of a key that many documents have.
    """
    spans = store(rows.groupBy(key).agg(F.min("id").alias("_low"), F.max("id").alias("_high")).where("_low < _high"), path)
    return rows.join(spans, key).where(F.col("id") > F.col("_low") if earlier else F.lit(True)).drop("_low", "_high")


def kept_words(text: bytes, starts: np.ndarray, window: int) -> list[bytes]:
    words = text.split()
    edge = np.zeros(len(words) + 1, np.int64)
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + window, -1)
    return [word for word, cover in zip(words, np.cumsum(edge[:-1]).tolist()) if not cover]


def without_repeats(docs: DataFrame, id_column: str = "doc_id", text: str = "text", window: int = 50,
                    first: int = 25, with_text: bool = False) -> DataFrame:
    """Drop every word that lies in a window which a document with a smaller id has too.

    Words are what ASCII white space separates, compared as they are.  Windows are
    judged on the texts as given, not on what is left of them; repeats within one
    document stay.  Ids must be unique integers.  Returns the id, ``n_words``,
    ``n_removed`` and ``kept_sha256``, the hash of the kept words joined by single
    spaces, and with ``with_text`` those words as ``kept_text``.  Null and blank texts
    have no words.  Other columns are ignored; an empty table gives an empty result.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text"))
    folder = fresh_work_dir(docs.sparkSession, "repeats")
    steps = lengths(window, first)

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch.column(1)):
                words = hash_words(piece.data, piece.offsets)
                chosen, hashes = chosen_pieces(words, steps[0], window)
                # A piece was chosen if one of the windows around it has its hash.
                around = np.zeros(window - steps[0], np.uint64)
                largest = sliding(np.maximum, np.concatenate([around, chosen, around]), len(around) + 1)
                at = np.flatnonzero((largest == hashes) & (hashes > 0)) if len(chosen) else np.zeros(0, np.int64)
                anchors = hashes[at].astype(np.int64)
                count = np.diff(np.searchsorted(at, words.first))
                kept = [b" ".join(piece.text(i).split()) for i in range(piece.hi - piece.lo)]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(piece.lo, piece.hi - piece.lo), pa.array(np.diff(words.first)),
                    pa.array([hashlib.sha256(k).digest() for k in kept], pa.binary()), lists(anchors, count, pa.int64()),
                ], ["id", "n_words", "digest", "anchors"])

    seen = store(docs.mapInArrow(look, "id long, n_words long, digest binary, anchors array<long>"), f"{folder}/seen")
    # Of documents with equal words, the first one stands for all.
    firsts = store(seen.groupBy("digest").agg(F.min("id").alias("original")), f"{folder}/firsts")
    anchors = (seen.join(firsts.select(F.col("original").alias("id")), "id", "left_semi")
               .select("id", F.explode(F.array_distinct("anchors")).alias("key")))
    marked = repeated(anchors, "key", f"{folder}/keys").groupBy("id").agg(F.collect_list("key").alias("keys"))

    def window_starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("keys")
            for piece in pieces(batch.column("text")):
                words = hash_words(piece.data, piece.offsets)
                chosen, _ = chosen_pieces(words, steps[0], window)
                starts, count = [], []
                for i, (lo, hi) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist())):
                    own = slice(lo, max(lo, hi - window + 1))
                    wanted = np.array(keys[piece.lo + i].as_py(), np.int64)
                    hit = np.flatnonzero(np.isin(chosen[own].astype(np.int64), wanted))
                    starts.append(hit)
                    count.append(len(hit))
                rows = (piece.lo, piece.hi - piece.lo)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(*rows), batch.column("text").slice(*rows),
                     lists(np.concatenate(starts), np.array(count), pa.int32())], ["id", "text", "starts"])

    schema = "id long, text string, starts array<int>"
    left = store(docs.join(marked, "id").mapInArrow(window_starts, schema), f"{folder}/{steps[0]}")
    path = f"{folder}/{steps[0]}"
    # The last look spares the earliest document, also when it is the only one.
    for length in steps[1:] or steps:
        def extend(batches: Iterator[pa.RecordBatch], length: int = length) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                starts = batch.column("starts")
                for piece in pieces(batch.column("text")):
                    words = hash_words(piece.data, piece.offsets)
                    hashes, _ = words.windows(length)
                    own = starts.slice(piece.lo, piece.hi - piece.lo)
                    at, count = own.flatten().to_numpy(), np.diff(own.offsets.to_numpy())
                    ids = np.repeat(batch.column("id").to_numpy()[piece.lo:piece.hi], count)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids), pa.array(at),
                         pa.array(hashes[np.repeat(words.first[:-1], count) + at].astype(np.int64))], ["id", "start", "key"])

        rows = left.mapInArrow(extend, "id long, start int, key long")
        again = repeated(rows, "key", f"{folder}/keys-{length}", earlier=length == window).groupBy("id").agg(F.collect_list("start").alias("starts"))
        left = store(left.drop("starts").join(again, "id").select("id", "text", "starts"), f"{folder}/again-{length}")
        drop_stored(docs.sparkSession, path)
        path = f"{folder}/again-{length}"
        if left.isEmpty():
            break

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [kept_words(t.encode(), np.array(s), window)
                     for t, s in zip(batch.column("text").to_pylist(), batch.column("starts").to_pylist())]
            kept = [b" ".join(w) for w in words]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([len(w) for w in words], pa.int64()),
                 pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string()),
                 pa.array([k.decode() for k in kept] if with_text else [None] * len(kept), pa.string())],
                ["id", "n_kept", "kept", "kept_text"])

    cuts = left.mapInArrow(cut, "id long, n_kept long, kept string, kept_text string")
    copy = (F.col("id") > F.col("original")) & (F.col("n_words") >= window)
    result = (seen.select("id", "n_words", "digest").join(firsts, "digest").join(cuts, "id", "left")
              .select(F.col("id").alias(id_column), "n_words",
                      F.when(copy, F.col("n_words")).otherwise(F.col("n_words") - F.coalesce("n_kept", "n_words")).alias("n_removed"),
                      F.when(copy, NOTHING).otherwise(F.coalesce("kept", F.lower(F.hex("digest")))).alias("kept_sha256"),
                      *([F.when(copy, "").otherwise(F.col("kept_text")).alias("kept_text")] if with_text else [])))
    if not with_text:
        return result
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), "[ \\t\\n\\x0b\\f\\r]+", " "))
    return (result.join(docs.select(F.col("id").alias(id_column), words.alias("_words")), id_column)
            .withColumn("kept_text", F.coalesce("kept_text", "_words")).drop("_words"))
