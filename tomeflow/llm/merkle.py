"""Merkle manifest of a table: hashes that prove which rows a dataset holds.

The rows of each group, in order, are the leaves of a tree; every three nodes in
a row have their common hash above them, up to the group's root, and the groups'
roots have the table's root above them in the same way.  A row is proved by the
hashes beside its way up.

Trees are cut into blocks of fixed height.  One task builds a block from its
leaves; the blocks' roots are the leaves of the blocks above, and so on, so the
work of every task is bounded however large a group is.  A block keeps its nodes
in van Emde Boas order: the upper half of its height first, then each subtree of
the lower half, all laid out in the same way.  The nodes that a way up touches then lie
in few places of any size, in memory and in a stored file.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tomeflow.functions.ranking import positions
from tomeflow.session import fresh_work_dir, store

FAN = 3      # nodes under one hash
HEIGHT = 7   # levels of hashes in a block, so 2,187 leaves at most
WIDTH = 64   # a hash as hexadecimal text


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row: each value as text after its length in bytes and a colon, ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def levels(leaves: int) -> int:
    """Levels of hashes above so many leaves."""
    height = 0
    while FAN ** height < leaves:
        height += 1
    return height


def nodes(height: int) -> int:
    """Nodes of a full tree with so many levels of hashes above its leaves."""
    return (FAN ** (height + 1) - 1) // (FAN - 1)


def address(height: int, depth: int, index: np.ndarray) -> np.ndarray:
    """Places of the nodes ``index`` at ``depth`` below the root in a tree laid out by halves of its height."""
    begin = np.zeros(len(index), np.int64)
    while height:
        upper = (height - 1) // 2  # levels of hashes above the leaves of the upper half
        if depth <= upper:
            height = upper
            continue
        lower, depth = height - upper - 1, depth - upper - 1
        tree, index = index // FAN ** depth, index % FAN ** depth
        begin += nodes(upper) + tree * nodes(lower)
        height = lower
    return begin


@lru_cache(maxsize=None)
def places(height: int) -> list[np.ndarray]:
    """Addresses of all nodes of a tree, level by level from the leaves up."""
    return [address(height, depth, np.arange(FAN ** depth)) for depth in range(height, -1, -1)]


def build_block(leaves: list[bytes], height: int) -> bytes:
    """Nodes of the tree over some leaves, in van Emde Boas order; where a run is short, places stay empty."""
    tree, level = bytearray(WIDTH * nodes(height)), leaves
    for depth, at in enumerate(places(height)):
        if depth:
            level = [hashlib.sha256(b"".join(level[i:i + FAN])).hexdigest().encode() for i in range(0, len(level), FAN)]
        for place, node in zip((at * WIDTH).tolist(), level):
            tree[place:place + WIDTH] = node
    return bytes(tree)


def node(tree: bytes, place: int) -> bytes:
    return tree[place * WIDTH:(place + 1) * WIDTH]


Way = list[tuple[bytes, bytes]]  # for each level from a leaf up, the joined hashes before and after the node


def siblings(tree: bytes, height: int, leaf: int, count: int) -> Way:
    """The way from one of ``count`` leaves to the root of its block."""
    way = []
    for at in places(height)[:-1]:
        first = leaf - leaf % FAN
        run = [node(tree, p) for p in at[first:min(first + FAN, count)].tolist()]
        way.append((b"".join(run[:leaf - first]), b"".join(run[leaf - first + 1:])))
        leaf, count = leaf // FAN, -(-count // FAN)
    return way


def fold(leaf: bytes, way: Way) -> bytes:
    """The root that a leaf leads to."""
    for before, after in way:
        leaf = hashlib.sha256(before + leaf + after).hexdigest().encode()
    return leaf


def write_way(way: Way) -> bytes:
    return b"".join(before + b"," + after + b";" for before, after in way)


def read_way(text: bytes) -> Way:
    return [tuple(level.split(b",")) for level in text.split(b";")[:-1]]


def grow(leaves: DataFrame, folder: str) -> tuple[list[DataFrame], DataFrame]:
    """Build the trees of all groups of ``group, place, leaf`` (places from 0), block by block.

    Further columns of the leaves stay with them, as lists.  Returns the blocks of each
    floor (``group, block, height, root, tree``) and the roots of all groups.  A block that
    is full or isn't its group's first one has others beside it, or could have, and goes up.
    """
    span, floors, tops = FAN ** HEIGHT, [], None
    while True:
        extra = [f for f in leaves.schema.fields if f.name not in ("group", "place", "leaf")]
        schema = ", ".join(["group string, block long, size int, height int, root string, tree binary",
                            *(f"`{f.name}` array<{f.dataType.simpleString()}>" for f in extra)])

        def build(key: tuple, table: pa.Table) -> pa.Table:
            table = table.sort_by("place")
            height = levels(len(table)) if key[1].as_py() == 0 and len(table) < span else HEIGHT
            tree = build_block([leaf.encode() for leaf in table["leaf"].to_pylist()], height)
            own = {f.name: pa.ListArray.from_arrays([0, len(table)], table[f.name].combine_chunks()) for f in extra}
            return pa.table({"group": pa.array([key[0].as_py()], pa.string()), "block": [key[1].as_py()], "size": pa.array([len(table)], pa.int32()),
                             "height": pa.array([height], pa.int32()), "root": [node(tree, 0).decode()], "tree": pa.array([tree], pa.binary()), **own})

        blocks = leaves.groupBy("group", F.floor(F.col("place") / span).alias("block")).applyInArrow(build, schema)
        floors.append(store(blocks, f"{folder}/floor-{len(floors)}"))
        on_top = (F.col("block") == 0) & (F.col("size") < span)
        roots = floors[-1].where(on_top).select("group", F.lit(len(floors) - 1).alias("floor"), F.col("root").alias("subroot"))
        tops = roots if tops is None else tops.union(roots)
        leaves = floors[-1].where(~on_top).select("group", F.col("block").alias("place"), F.col("root").alias("leaf"))
        if leaves.isEmpty():
            return floors, tops


def ways_down(floors: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Blocks of the lowest floor with what lies above them: ``above`` (the way from their root), ``subroot`` and ``root``.

    ``tops`` has these for the top block of each group, with its floor.
    """
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ways = [write_way(siblings(row["tree"], row["height"], i, row["size"])) + row["above"] for i in range(row["size"])]
                same = {name: [row[name]] * len(ways) for name in ("group", "subroot", "root")}
                first = row["block"] * FAN ** HEIGHT
                yield pa.RecordBatch.from_pydict({**same, "block": range(first, first + len(ways)), "above": ways},
                                                 pa.schema([("group", pa.string()), ("block", pa.int64()), ("above", pa.binary()),
                                                            ("subroot", pa.string()), ("root", pa.string())]))

    schema, known = "group string, block long, above binary, subroot string, root string", None
    for floor in range(len(floors) - 1, -1, -1):
        own = tops.where(F.col("floor") == floor).select("group", F.lit(0).cast("long").alias("block"), "above", "subroot", "root")
        known = own if known is None else own.union(known)
        blocks = floors[floor].withColumnRenamed("root", "block_root").join(known, ["group", "block"])
        if floor:
            known = (blocks.select("group", "block", "size", "height", "tree", "above", "subroot", "root").mapInArrow(spread, schema))
    return blocks


def prove_rows(rows: DataFrame, id_column: str, group: str, leaf: str, claim: str, with_way: bool = False) -> DataFrame:
    """Prove for each row whether it is what the manifest of the table holds.

    ``leaf`` is the hash of the row as it was (see ``row_digest``), ``claim`` that of the row to
    be checked.  Groups are ordered by name, null first, and their rows by id (null first), then by leaf.
    Returns the id, ``leaf``, ``subroot`` of its group, ``root`` of the table, ``proof_sha256`` (hash of all
    hashes beside the row's way up), ``folded_root`` (where the claim leads) and ``verified``; with
    ``with_way`` also ``way``, those hashes themselves (``before,after;`` for each level).  Other
    columns are ignored; an empty table has no root and gives no rows.
    """
    folder = fresh_work_dir(rows.sparkSession, "merkle")
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))  # null comes first and is no other name
    given = store(rows.select(name.alias("group"), F.col(id_column).alias("id"), F.col(leaf).alias("leaf"), F.col(claim).alias("claim")),
                  f"{folder}/rows")
    placed = positions(given, [F.col("id").asc_nulls_first(), F.col("leaf"), F.col("claim")], "place", "group")
    floors, subroots = grow(placed.withColumn("place", F.col("place") - 1).withColumn("leaf_text", F.col("leaf")), f"{folder}/rows-up")
    subroots = store(subroots, f"{folder}/subroots")

    # The groups' roots are the leaves of one more tree.
    listed = positions(subroots, [F.col("group")], "place").select(
        F.lit("").alias("group"), (F.col("place") - 1).alias("place"), F.col("subroot").alias("leaf"), F.col("group").alias("name"), "floor")
    upper, top = grow(listed, f"{folder}/groups-up")
    top = top.select("group", "floor", F.lit(b"").alias("above"), "subroot", F.col("subroot").alias("root"))

    def prove_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ways = [write_way(siblings(row["tree"], row["height"], i, row["size"])) + row["above"] for i in range(row["size"])]
                leaves = [node(row["tree"], p).decode() for p in places(row["height"])[0][:row["size"]].tolist()]
                yield pa.RecordBatch.from_arrays([pa.array(row["name"], pa.string()), pa.array(row["floor"], pa.int32()), pa.array(ways, pa.binary()),
                                                  pa.array(leaves), pa.array([row["root"]] * len(ways))], ["group", "floor", "above", "subroot", "root"])

    tops = store(ways_down(upper, top).select("tree", "height", "size", "above", "name", "floor", "root")
                 .mapInArrow(prove_group, "group string, floor int, above binary, subroot string, root string"), f"{folder}/tops")
    kind = rows.schema[id_column].dataType.simpleString()

    def prove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, row in enumerate(batch.drop_columns(["id"]).to_pylist()):
                above, out = read_way(row["above"]), []
                for i, claimed in enumerate(row["claim"]):
                    way = siblings(row["tree"], row["height"], i, row["size"]) + above
                    out.append((hashlib.sha256(b"".join(chain.from_iterable(way))).hexdigest(), fold(claimed.encode(), way).decode(),
                                write_way(way).decode() if with_way else None))
                proofs, folded, texts = zip(*out)
                yield pa.RecordBatch.from_arrays(
                    [batch["id"][k].values, pa.array(row["leaf_text"]), pa.array([row["subroot"]] * len(out)), pa.array([row["root"]] * len(out)),
                     pa.array(proofs), pa.array(folded), pa.array([f == row["root"] for f in folded]), pa.array(texts, pa.string())],
                    ["id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified", "way"])

    proved = ways_down(floors, tops).select("id", "claim", "leaf_text", "tree", "height", "size", "above", "subroot", "root").mapInArrow(
        prove, f"id {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean, way string")
    return proved.withColumnRenamed("id", id_column) if with_way else proved.drop("way").withColumnRenamed("id", id_column)
