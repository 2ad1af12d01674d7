"""Helpers for tables of texts: free column names, row numbers, and lookups that leave most texts where they are."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tomeflow.session import fresh_work_dir, store

BITMAP_BITS = 1 << 26  # 8 MB, whatever the number of keys
ROW_BITS = 36          # rows that one file may hold, as a power of two


def other_columns(table: DataFrame, *names: str) -> list[str]:
    """Quoted names of all columns but these; Spark and Parquet files see no difference in case."""
    taken = {n.lower() for n in names}
    return [f"`{c}`" for c in table.columns if c.lower() not in taken]


def free_name(table: DataFrame, name: str) -> str:
    """A name like ``name`` that no column has."""
    while name.lower() in {c.lower() for c in table.columns}:
        name = f"_{name}"
    return name


def bitmap(keys: DataFrame) -> np.ndarray:
    """Bits of all 64-bit ``key`` values, put together on the executors."""
    rows = (keys.select(F.pmod("key", F.lit(BITMAP_BITS)).alias("place"))
            .groupBy((F.col("place") / 64).cast("int").alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(pmod(place, 64) as int))")).alias("bits")).toPandas())
    bits = np.zeros(BITMAP_BITS // 64, np.int64)
    bits[rows["word"]] = rows["bits"]
    return bits.view(np.uint64)


def marked(keys: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Which keys may be among those of a bitmap; all that are, and a few others."""
    place = keys.view(np.uint64) & np.uint64(BITMAP_BITS - 1)
    return (bits[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63))) & np.uint64(1) > 0


def maybe_among(column: str, keys: DataFrame) -> Column:
    """Whether a value may be in the same column of ``keys``: false only where it is not.

    Rows that a join would drop, or leave alone, can so be told before they are shuffled.
    """
    bits = bitmap(keys.select(F.xxhash64(column).alias("key")))

    def look(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(marked(batch.to_numpy(np.int64), bits))

    return F.pandas_udf(look, "boolean")(F.xxhash64(column))


def without_rows(table: DataFrame, column: str, dropped: DataFrame) -> DataFrame:
    """Anti-join on a column without nulls that moves only rows which may have to go."""
    perhaps = maybe_among(column, dropped)
    return table.where(~perhaps).union(table.where(perhaps).join(dropped, column, "left_anti").select(*other_columns(table)))


def numbered(table: DataFrame, name: str) -> DataFrame:
    """The table with a unique number for each row, the same whenever it is read.

    Rows of stored files are numbered by their place in them; the files' own numbers are a
    short list that every task gets.  Any other table is stored first.
    """
    folder = fresh_work_dir(table.sparkSession, "numbered")
    file, place = free_name(table, "file"), free_name(table, "place")
    try:
        placed = table.select("*", F.col("_metadata.file_path").alias(file), F.col("_metadata.row_index").alias(place))
    except AnalysisException:  # no files to read
        return store(table.withColumn(name, F.monotonically_increasing_id()), f"{folder}/rows")
    number = (F.row_number().over(Window.orderBy(file)) - 1).cast("long")
    files = store(placed.select(file).distinct().withColumn(name, number), f"{folder}/files")
    row = F.shiftleft(F.col(name), ROW_BITS) + F.col(place)
    return placed.join(F.broadcast(files), file).select(*other_columns(table), row.alias(name))
