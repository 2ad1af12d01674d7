"""Exact self-join of documents on the Jaccard similarity of their word n-grams.

Every document becomes a sorted array of n-gram hashes, the rarest words'
n-grams first.  Two sets as similar as asked for must share an n-gram within
the first few of either array, so only those are looked up.  The work then
narrows in steps, each linear in the documents:

1. documents with equal sets are one class from here on;
2. the n-grams of the array heads that two classes share form tiles, each
   for a narrow band of set sizes; a tile holds bitmap signatures, whose bit
   counts bound every overlap from above;
3. classes that the bounds leave together are grouped, and the sorted arrays
   of each group are intersected exactly.

Within a tile or a group a document is compared only until it joins the
others, so a thousand near copies cost about a thousand comparisons times the
few that stay apart.  Tiles and groups beyond a fixed size are dealt out in
blocks, which two shared documents tie together; then only what has not joined
the largest component is compared with the other blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tomeflow.llm.tables import maybe_among
from tomeflow.llm.words import gram_loads, hash_words, join_hashes, lists, mix, pieces, word_weights
from tomeflow.operators.components import connected_components
from tomeflow.session import drop_stored, fresh_work_dir, store

TILE_BYTES = 8 << 20   # signatures or arrays in one block of a tile; a task holds two blocks at most


def ngram_sets(data: np.ndarray, offsets: np.ndarray, n: int, weights: np.ndarray) -> list[np.ndarray]:
    """Sorted distinct n-gram keys of each document: 8 bits of word counts, 56 of a hash.

    A document with fewer than ``n`` words has them all as its one n-gram.
    """
    words = hash_words(data, offsets, lower=True)
    grams, whole = words.windows(n)
    if len(grams):
        keys = (gram_loads(words, n, weights) << np.uint64(56)) | (grams >> np.uint64(8))
    out = []
    for lo, hi in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if hi - lo >= n:
            out.append(np.unique(keys[lo:hi - n + 1]))
        elif hi > lo:
            short = words.hashes[lo:lo + 1]
            for k in range(lo + 1, hi):
                short = join_hashes(short, words.hashes[k:k + 1])
            out.append(mix(short) >> np.uint64(8))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def size_band(size: np.ndarray, percent: int) -> np.ndarray:
    """Number of the size's band; sets of the wanted similarity lie in one band or in two next to each other."""
    return np.floor(np.log(np.maximum(size, 1)) / np.log(100 / percent) + 1e-9).astype(np.int32)


def signature_bits(band: int, percent: int) -> int:
    """Width of the bitmaps compared in a band: two bits or more for each member of a set."""
    return 1 << int(np.ceil(np.log2(max(64, 2 * (100 / percent) ** (band + 1)))))


def signature(keys: np.ndarray, bits: int) -> bytes:
    marks = np.zeros(bits, bool)
    marks[(keys % np.uint64(bits)).astype(np.int64)] = True
    return np.packbits(marks, bitorder="little").tobytes()


def spread(count: int, joins: Callable[[int, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all of ``count`` items which chains of ``joins`` connect.

    ``joins(i, others)`` says which of the others belong with item i.
    """
    left, queue, a, b = np.arange(count), [], [], []
    while len(left):
        if not queue:
            queue, left = [int(left[0])], left[1:]
            continue
        i = queue.pop()
        hit = joins(i, left)
        found, left = left[hit], left[~hit]
        a.append(np.full(len(found), i))
        b.append(found)
        queue.extend(found.tolist())
    empty = [np.zeros(0, np.int64)]
    return np.concatenate(a + empty), np.concatenate(b + empty)


def bound_links(sizes: np.ndarray, signatures: list[bytes], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links among the sets whose bitmaps don't rule out the wanted similarity."""
    bits = min(map(len, signatures))
    rows = np.zeros((len(signatures), bits // 8), np.uint64)
    for i, raw in enumerate(signatures):  # wider ones are folded to the narrowest
        rows[i] = np.bitwise_or.reduce(np.frombuffer(raw, np.uint64).reshape(-1, bits // 8), axis=0)

    def joins(i: int, others: np.ndarray) -> np.ndarray:
        near = 100 * np.minimum(sizes[i], sizes[others]) >= percent * np.maximum(sizes[i], sizes[others])
        some = rows[others[near]]
        lost_here = np.bitwise_count(rows[i] & ~some).sum(axis=1, dtype=np.int64)
        lost_there = np.bitwise_count(some & ~rows[i]).sum(axis=1, dtype=np.int64)
        shared = np.minimum(sizes[i] - lost_here, sizes[others[near]] - lost_there)
        near[near] = 100 * shared >= percent * (sizes[i] + sizes[others[near]] - shared)
        return near

    return spread(len(sizes), joins)


def exact_links(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links among the sorted arrays that really are as similar as asked for."""
    sizes = np.array([len(s) for s in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.cumsum(sizes)
    mark = np.zeros(len(codes), np.int64)

    def joins(i: int, others: np.ndarray) -> np.ndarray:
        near = 100 * np.minimum(sizes[i], sizes[others]) >= percent * np.maximum(sizes[i], sizes[others])
        picked = others[near]
        if len(picked):
            mark[codes[ends[i] - sizes[i]:ends[i]]] = 1
            if 4 * len(picked) > len(sizes):
                shared = np.add.reduceat(mark[codes], ends - sizes)[picked]
            else:
                shared = np.array([mark[codes[ends[j] - sizes[j]:ends[j]]].sum() for j in picked])
            mark[codes[ends[i] - sizes[i]:ends[i]]] = 0
            near[near] = 100 * shared >= percent * (sizes[i] + sizes[picked] - shared)
        return near

    return spread(len(sets), joins)


def own_blocks(rows: DataFrame, groups: DataFrame, keys: list[str]) -> DataFrame:
    """``id, cell``: the rows of each group in as many cells as ``groups`` has ``blocks`` for it; its ids ``a`` and ``b`` are in all."""
    own = F.array(F.pmod(F.xxhash64("id"), F.col("blocks")))
    every = F.expr("sequence(0L, blocks - 1)")
    return (rows.join(groups, keys).withColumn("block", F.explode(F.when(F.col("id").isin(F.col("a"), F.col("b")), every).otherwise(own)))
            .select("id", F.xxhash64(*keys, "block").alias("cell")))


def across_blocks(rows: DataFrame, groups: DataFrame, keys: list[str], links: DataFrame, path: str) -> DataFrame:
    """``id, cell``: cells where rows outside their group's largest component meet all other rows of the group.

    Rows that ``links`` connect need no more comparisons with each other.  Those left over
    are dealt out in ``parts`` of a block's size, and each part meets each block in one cell.
    """
    joined = connected_components(links).select(F.col("node").alias("id"), F.col("component").alias("joined"))
    placed = store(rows.join(groups.where("blocks > 1"), keys).join(joined, "id", "left")
                   .select("id", *keys, "blocks", F.coalesce("joined", "id").alias("joined")), f"{path}/placed")
    largest = store(placed.groupBy(*keys, "blocks", "joined").count().groupBy(*keys, "blocks")
                    .agg(F.max_by("joined", F.struct("count", "joined")).alias("largest"),
                         F.ceil(F.col("blocks") * (1 - F.max("count") / F.sum("count"))).alias("parts"))
                    .where("parts > 0").drop("blocks"), f"{path}/largest")
    dealt = (placed.join(largest, keys).withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
             .withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts"))))
    everyone = dealt.withColumn("part", F.explode(F.expr("sequence(0L, parts - 1)")))
    left_over = (dealt.where("joined != largest").withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
                 .where("other != block").withColumn("block", F.col("other")))
    cell = F.xxhash64(*keys, "block", "part").alias("cell")
    return everyone.select("id", cell).union(left_over.select("id", cell))


def links_in_groups(rows: DataFrame, groups: DataFrame, keys: list[str], find: Callable[[DataFrame, str], DataFrame],
                    path: str) -> DataFrame:
    """Links that connect what belongs together in each group of ``rows`` (``id`` and ``keys``).

    ``find`` takes ``id, cell`` and a folder, and returns the links within each cell.
    """
    links = store(find(own_blocks(rows, groups, keys), f"{path}/own"), f"{path}/links")
    if groups.where("blocks > 1").isEmpty():
        return links
    return links.union(find(across_blocks(rows, groups, keys, links, path), f"{path}/across"))


def links_by_cell(cells: DataFrame, find: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """Run ``find`` on each cell's rows (columns ``cell``, ``id`` and more); returns links a, b of ids."""

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def close(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
            table = pa.Table.from_batches(parts)
            ids = table["id"].to_numpy()
            a, b = find(table) if len(ids) > 1 else (np.zeros(0, np.int64),) * 2
            return pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], ["a", "b"])

        held: list[pa.RecordBatch] = []
        for batch in batches:
            cell = batch.column("cell").to_numpy()
            cuts = [0, *(np.flatnonzero(cell[1:] != cell[:-1]) + 1).tolist(), len(cell)]
            for lo, hi in zip(cuts[:-1], cuts[1:]):
                if held and hi > lo and held[0].column("cell")[0].as_py() != cell[lo]:
                    yield close(held)
                    held = []
                if hi > lo:
                    held.append(batch.slice(lo, hi - lo))
        if held:
            yield close(held)

    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(linked, "a long, b long")


def similar_documents(docs: DataFrame, id_column: str = "doc_id", text: str = "text", n: int = 5,
                      percent: int = 80) -> DataFrame:
    """Group documents that chains of similar texts connect.

    Two documents are linked when the Jaccard similarity of their sets of word
    ``n``-grams (lower case, split at ASCII white space) is ``percent`` per cent or
    more.  Ids must be unique integers.  Returns one row per document: the id,
    ``n_shingles`` (size of its set) and ``component_id``, the smallest id reachable
    by links.  Null, empty and blank texts have an empty set and no links.  Other
    columns are ignored; an empty table gives an empty result.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text"))
    folder = fresh_work_dir(docs.sparkSession, "ngram-join")
    weights = word_weights(docs, "text")

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch.column(1)):
                sets = ngram_sets(piece.data, piece.offsets, n, weights)
                size = np.array([len(s) for s in sets])
                # As many as may be missing from a set that is similar enough, and one more.
                head = np.where(size > 0, size - (percent * size + 99) // 100 + 1, 0)
                band = size_band(size, percent)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(piece.lo, piece.hi - piece.lo), pa.array(size), pa.array(band),
                    pa.array([int(np.add.reduce(mix(s)).astype(np.int64)) for s in sets], pa.int64()),
                    pa.array([int(np.bitwise_xor.reduce(mix(~s)).astype(np.int64)) for s in sets], pa.int64()),
                    lists(np.concatenate([s[:k] for s, k in zip(sets, head)]).astype(np.int64), head, pa.int64()),
                    pa.array([signature(s, signature_bits(b + 1, percent)) for s, b in zip(sets, band.tolist())], pa.binary()),
                ], ["id", "size", "band", "f1", "f2", "head", "bits"])

    profiles = store(docs.mapInArrow(
        profile, "id long, size long, band int, f1 long, f2 long, head array<long>, bits binary"), f"{folder}/profiles")
    same = ["size", "f1", "f2"]
    classes = profiles.where("size > 0").groupBy(*same).agg(F.min("id").alias("class"))

    # Tiles: array heads that classes share, by size band and the one below it.
    heads = (profiles.join(classes.select(F.col("class").alias("id")), "id", "left_semi")
             .select("id", F.explode("head").alias("gram")))
    # Stored, so that the join has plain shuffles on both sides and Spark can split a common n-gram's rows.
    shared = store(heads.groupBy("gram").agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a < b").select("gram"),
                   f"{folder}/shared")
    tiled = (heads.join(shared, "gram").join(profiles.select("id", "size", "band"), "id")
             .select("id", "gram", "size", F.explode(F.expr("array(band, band + 1)")).alias("tile"), "band"))
    tiles = (tiled.groupBy("gram", "tile")
             .agg(F.min("id").alias("a"), F.max("id").alias("b"), F.max("band").alias("top"), F.count("id").alias("n"),
                  F.sum("size").alias("total"), F.bit_xor(F.xxhash64("id")).alias("m1"), F.bit_xor(F.xxhash64("id", "id")).alias("m2"))
             .where("a < b and top = tile")
             # Copies share many n-grams; of tiles with the same members one is enough.
             .groupBy("tile", "n", "total", "m1", "m2", "a", "b").agg(F.min("gram").alias("gram"))
             .select("gram", "tile", "a", "b", F.ceil(F.greatest(F.col("total") / (2 * TILE_BYTES), F.col("n") / 4096)).alias("blocks")))

    def bounded(cells: DataFrame, _: str) -> DataFrame:
        return links_by_cell(cells.join(profiles.select("id", "size", "bits"), "id"),
                             lambda t: bound_links(t["size"].to_numpy(), t["bits"].to_pylist(), percent))

    loose = links_in_groups(tiled.select("id", "gram", "tile"), store(tiles, f"{folder}/tiles"), ["gram", "tile"], bounded, f"{folder}/loose")
    groups = store(connected_components(loose), f"{folder}/groups").withColumnRenamed("node", "id")
    # Heads and signatures have done their work; what stays of the profiles is small.
    profiles = store(profiles.select("id", *same), f"{folder}/sizes")
    classes = profiles.where("size > 0").groupBy(*same).agg(F.min("id").alias("class"))
    drop_stored(docs.sparkSession, f"{folder}/profiles")

    # Groups: the arrays themselves, for the classes that the bounds left together.
    def arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch.column("text")):
                sets = ngram_sets(piece.data, piece.offsets, n, weights)
                rows = slice(piece.lo, piece.hi - piece.lo)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(rows.start, rows.stop), batch.column("cell").slice(rows.start, rows.stop),
                     pa.array([s.tobytes() for s in sets], pa.binary())], ["id", "cell", "keys"])

    sized = groups.join(profiles.select("id", "size"), "id")
    blocks = (sized.groupBy("component").agg(F.min("id").alias("a"), F.max("id").alias("b"), F.sum("size").alias("total"))
              .select("component", "a", "b", F.ceil(F.col("total") * 8 / TILE_BYTES).alias("blocks")))

    def exact(cells: DataFrame, path: str) -> DataFrame:
        cells = store(cells, path)
        texts = docs.where(maybe_among("id", cells)).join(cells, "id").select("id", "cell", "text")
        return links_by_cell(texts.mapInArrow(arrays, "id long, cell long, keys binary"),
                             lambda t: exact_links([np.frombuffer(k, np.uint64) for k in t["keys"].to_pylist()], percent))

    links = links_in_groups(sized.select("id", "component"), store(blocks, f"{folder}/blocks"), ["component"], exact, f"{folder}/exact")
    found = connected_components(links).select(F.col("node").alias("class"), "component")
    labels = classes.join(found, "class", "left").select(*same, F.coalesce("component", "class").alias("component_id"))
    return (profiles.select("id", *same).join(labels, same, "left")
            .select(F.col("id").alias(id_column), F.col("size").alias("n_shingles"),
                    F.coalesce("component_id", "id").alias("component_id")))
