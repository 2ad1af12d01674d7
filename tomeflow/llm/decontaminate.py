"""Benchmark items that training documents contain, edited copies included.

Each item is known by its rare word n-grams.  How often every n-gram of the items
stands in the documents is counted first; an item then gives up its most common
ones, but only so many that no copy above the threshold can miss all the others.
A document that has one of the rest gives a passage around it; passages meet the
items through a join on the n-gram, and a Smith-Waterman alignment of the words
scores each pair.  Documents are only scanned: what leaves the scans are counts and
passages.  A bitmap of fixed size tells a scan which n-grams to look at, so nothing
sent to the tasks grows with the benchmark or the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tomeflow.llm.words import PUNCTUATION, hash_words, lists, pieces
from tomeflow.session import fresh_work_dir, store

BITMAP_BITS = 1 << 26  # 8 MB, whatever the number of n-grams
MATCH, MISMATCH, GAP = 2, -1, -1
OFTEN = 8  # an n-gram is common if it occurs so many times as often as the item's middle one


def word_lists(docs: DataFrame) -> DataFrame:
    """``id, text`` to ``id, words``: hashes of lower-case words without punctuation."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch.column(1)):
                words = hash_words(piece.data, piece.offsets, True, PUNCTUATION)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(piece.lo, piece.hi - piece.lo),
                     lists(words.hashes.astype(np.int64), np.diff(words.first), pa.int64())], ["id", "words"])

    return docs.mapInArrow(read, "id long, words array<long>")


def item_ngrams(items: DataFrame, n: int) -> DataFrame:
    """``id, text`` to one row per distinct n-gram: ``item, gram`` and ``times``, how often the item has it."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch.column(1)):
                words = hash_words(piece.data, piece.offsets, True, PUNCTUATION)
                grams, whole = words.windows(n)
                owner = np.repeat(np.arange(piece.lo, piece.hi), np.diff(words.first))[:len(grams)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(owner[whole])), pa.array(grams[whole].astype(np.int64))],
                    ["item", "gram"])

    return items.mapInArrow(cut, "item long, gram long").groupBy("item", "gram").agg(F.count(F.lit(1)).alias("times"))


def bitmap(grams: DataFrame) -> np.ndarray:
    """Bits of all n-grams, put together on the executors in rows of 4,096 bits."""
    place = F.pmod("gram", F.lit(BITMAP_BITS))
    rows = (grams.select((place / 64).cast("int").alias("word"), F.expr("shiftleft(1L, cast(pmod(gram, 64) as int))").alias("bit"))
            .groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas())
    bits = np.zeros(BITMAP_BITS // 64, np.int64)
    bits[rows["word"]] = rows["bits"]
    return bits.view(np.uint64)


def hits(grams: np.ndarray, whole: np.ndarray, bits: np.ndarray) -> np.ndarray:
    place = grams & np.uint64(BITMAP_BITS - 1)
    marked = (bits[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63))) & np.uint64(1)
    return np.flatnonzero(whole & (marked > 0))


def corpus_counts(docs: DataFrame, grams: DataFrame, n: int) -> DataFrame:
    """``gram, n_found``: how often the documents have each of the n-grams, and perhaps a few others."""
    bits = bitmap(grams)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch.column(0)):
                found, whole = hash_words(piece.data, piece.offsets, True, PUNCTUATION).windows(n)
                seen, times = np.unique(found[hits(found, whole, bits)], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int64)), pa.array(times.astype(np.int64))], ["gram", "n_found"])

    return docs.select("text").mapInArrow(count, "gram long, n_found long").groupBy("gram").agg(F.sum("n_found").alias("n_found"))


def rare_seeds(grams: DataFrame, counts: DataFrame, n: int, threshold: float) -> DataFrame:
    """``item, gram`` without the common n-grams that an item can spare.

    A copy may have so many words replaced or left out that it just reaches the threshold,
    and each takes up to ``n`` n-grams with it.  What must be left of the item, less one, can be spared.
    """
    item = Window.partitionBy("item")
    replaced = F.floor((F.col("total") + n - 1) * (MATCH * (1 - threshold) / (MATCH - MISMATCH)) + 1e-9)
    commonest = item.orderBy(F.desc("n_found"), "gram").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (grams.join(counts, "gram", "left").fillna(0, ["n_found"])
            .withColumn("total", F.sum("times").over(item)).withColumn("middle", F.median("n_found").over(item))
            .withColumn("dropped", F.sum("times").over(commonest))
            .where((F.col("dropped") >= F.col("total") - n * replaced) | (F.col("n_found") <= OFTEN * (F.col("middle") + 1)))
            .select("item", "gram"))


def passages(docs: DataFrame, seeds: DataFrame, n: int, reach: int) -> DataFrame:
    """Passages around the seeds: ``id, start, words`` and ``seeds``, each with its place; passages that meet are one."""
    bits = bitmap(seeds)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch.column(1)):
                words = hash_words(piece.data, piece.offsets, True, PUNCTUATION)
                grams, whole = words.windows(n)
                at = hits(grams, whole, bits)
                if not len(at):
                    continue
                owner = np.searchsorted(words.first, at, "right") - 1
                lo = np.maximum(at - reach, words.first[owner])
                hi = np.minimum(at + n + reach, words.first[owner + 1])
                fresh = np.append(True, lo[1:] >= hi[:-1])
                begin = np.flatnonzero(fresh)
                end = np.append(begin[1:], len(at)) - 1
                lo, hi, held = lo[begin], hi[end], end - begin + 1
                spans = np.concatenate([np.arange(a, b) for a, b in zip(lo, hi)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(piece.lo + owner[begin])), pa.array(lo - words.first[owner[begin]]),
                     lists(words.hashes[spans].astype(np.int64), hi - lo, pa.int64()),
                     lists(grams[at].astype(np.int64), held, pa.int64()), lists(at - np.repeat(lo, held), held, pa.int64())],
                    ["id", "start", "words", "grams", "places"])

    return docs.mapInArrow(scan, "id long, start long, words array<long>, grams array<long>, places array<long>")


def alignment_scores(items: list[np.ndarray], texts: list[np.ndarray]) -> np.ndarray:
    """Smith-Waterman score of each pair of word sequences, as a share of the item's best.

    All pairs advance together, one word of the items at a time.
    """
    rows, width = max(map(len, items), default=0), max(map(len, texts), default=0)
    a, b = np.zeros((len(items), rows), np.int64), np.ones((len(items), width), np.int64)
    inside, there = np.zeros(a.shape, bool), np.zeros(b.shape, bool)
    for k, (x, y) in enumerate(zip(items, texts)):
        a[k, :len(x)], inside[k, :len(x)] = x, True
        b[k, :len(y)], there[k, :len(y)] = y, True
    slope = -GAP * np.arange(width + 1, dtype=np.int32)
    line, best = np.zeros((len(items), width + 1), np.int32), np.zeros(len(items), np.int32)
    for i in range(rows):
        same = (b == a[:, i:i + 1]) & there & inside[:, i:i + 1]
        new = np.zeros_like(line)
        new[:, 1:] = np.maximum(line[:, :-1] + np.where(same, MATCH, MISMATCH), line[:, 1:] + GAP)
        np.maximum(new, 0, out=new)
        # Gaps along the text: the best earlier cell less its distance.
        line = np.maximum.accumulate(new + slope, axis=1) - slope
        best = np.maximum(best, line.max(axis=1))
    return best / np.maximum(1, MATCH * np.array([len(x) for x in items]))


def contaminated(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text: str = "text",
                 item_column: str = "item_id", item_text: str = "text", n: int = 3,
                 threshold: float = 0.6) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds, exactly or edited.

    The score is that of the best local alignment of their words (2 for a match, -1
    for another word or a gap) over that of a full match; pairs from ``threshold`` on
    are returned: both ids, ``score`` and ``start_word``, where the passage searched
    begins.  Copies with words replaced or left out are found as long as they have ``n`` words of the item in a
    row; where words were put in between, these must not be common ones only.
    Items with fewer than ``n`` words and null or blank texts match nothing.  Documents or items that
    repeat an id are reported together, and documents without an id under null.  Other columns are ignored;
    empty tables give no rows.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text"))
    items = (benchmark.where(F.col(item_column).isNotNull() & F.col(item_text).isNotNull())
             .select(F.col(item_column).cast("long").alias("id"), F.col(item_text).alias("text")))
    folder = fresh_work_dir(docs.sparkSession, "decontaminate")
    grams = store(item_ngrams(items, n), f"{folder}/grams")
    seeds = store(rare_seeds(grams, corpus_counts(docs, grams, n), n, threshold), f"{folder}/seeds")
    # With more foreign words in between than this allows, a copy scores below the threshold.
    reach = lambda length: F.ceil(length * (3 - 2 * threshold))
    words = word_lists(items).select(F.col("id").alias("item"), "words", reach(F.size("words")).alias("reach"))
    found = store(passages(docs, seeds, n, words.agg(F.max("reach")).first()[0] or 0)
                  .withColumn("passage", F.monotonically_increasing_id()), f"{folder}/passages")
    pairs = (found.select("passage", F.explode(F.arrays_zip("grams", "places")).alias("seed"))
             .select("passage", F.col("seed.grams").alias("gram"), F.col("seed.places").alias("place")).join(seeds, "gram")
             .groupBy("passage", "item").agg(F.min("place").alias("first"), F.max("place").alias("last")))
    # Each item is aligned with the words around its own seeds.
    lo = F.greatest(F.lit(0), F.col("first") - F.col("reach"))
    near = F.slice("text_words", (lo + 1).cast("int"), (F.col("last") + n + F.col("reach") - lo).cast("int"))
    sides = (pairs.join(words, "item").join(found.select("passage", "id", "start", F.col("words").alias("text_words")), "passage")
             .select("id", "item", (F.col("start") + lo).alias("start"), "words", near.alias("passage")))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            item, passage = ([words.values.to_numpy() for words in batch.column(c)] for c in ("words", "passage"))
            # A score needs at least that share of the item's words.
            held = np.array([np.isin(a, b).mean() for a, b in zip(item, passage)])
            order = np.flatnonzero(held >= threshold - 1e-9)
            order = order[np.argsort([len(passage[k]) for k in order], kind="stable")]
            scores, lo = np.zeros(len(item)), 0
            while lo < len(order):  # pairs of like length together, about a million cells
                longest = max(1, len(passage[order[min(lo + 255, len(order) - 1)]]))
                some = order[lo:lo + max(1, min(256, (1 << 20) // longest))]
                scores[some] = alignment_scores([item[k] for k in some], [passage[k] for k in some])
                lo += len(some)
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("item"), pa.array(scores), batch.column("start")],
                                             ["id", "item", "score", "start"])

    return (sides.mapInArrow(align, "id long, item long, score double, start long").where(F.col("score") >= threshold)
            .groupBy("id", "item").agg(F.max(F.struct("score", -F.col("start"))).alias("best"))
            .select(F.col("id").alias(id_column), F.col("item").alias(item_column), "best.score",
                    (-F.col("best.col2")).alias("start_word")))
