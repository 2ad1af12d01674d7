"""Loading staging batches into the star schema and refreshing the marts.

Layout under a warehouse folder::

    dim_author/ dim_publisher/ dim_supplier/ dim_category/ dim_product/ dim_date/
    fact_book_sales/load_run=N/          (what one load added, which may be many batches)
    fact_batches/                        (which folder has which batch)
    sales_mart/collect_year=Y/collect_month=M/
    top_10_monthly/collect_year=Y/collect_month=M/

Dimensions are insert-only: each load appends the anti-joined new keys.
Because ids are key hashes and the product's url comes from its earliest
batch, loading many batches in one job gives exactly the tables that loading
them one by one in ascending order gives, so a backlog is loaded in a single
pass.  A load writes one folder of the fact, however many batches it has, and
re-running a batch replaces its rows there.  Marts are rebuilt per month partition:
only months touched by newly loaded batches are recomputed.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tomeflow.operators import marts, warehouse as wh
from tomeflow.schemas import (DATA_QUALITY_LOG_SCHEMA, DATE_PART_FIELDS, DIM_AUTHOR_SCHEMA, DIM_CATEGORY_SCHEMA,
                              DIM_DATE_SCHEMA, DIM_PRODUCT_SCHEMA, DIM_PUBLISHER_SCHEMA,
                              DIM_SUPPLIER_SCHEMA, FACT_COLUMNS, FACT_SCHEMA, SALES_MART_SCHEMA, STAGING_SCHEMA, TOP10_SCHEMA)
from tomeflow.session import drop_stored, fresh_work_dir, path_exists, store
from tomeflow.sources.staging import read_staging

FACT_STORED_SCHEMA = T.StructType([*FACT_SCHEMA.fields, T.StructField("load_run", T.LongType())])
FACT_BATCHES_SCHEMA = T.StructType([T.StructField("load_batch", T.LongType()), T.StructField("load_run", T.LongType())])

DIM_SCHEMAS = {
    "dim_author": DIM_AUTHOR_SCHEMA, "dim_publisher": DIM_PUBLISHER_SCHEMA,
    "dim_supplier": DIM_SUPPLIER_SCHEMA, "dim_category": DIM_CATEGORY_SCHEMA,
    "dim_product": DIM_PRODUCT_SCHEMA, "dim_date": DIM_DATE_SCHEMA,
}


@dataclass
class Star:
    """The six dimensions and the fact as DataFrames."""
    dim_author: DataFrame
    dim_publisher: DataFrame
    dim_supplier: DataFrame
    dim_category: DataFrame
    dim_product: DataFrame
    dim_date: DataFrame
    fact: DataFrame

    def dims(self) -> dict[str, DataFrame]:
        return {n: getattr(self, n) for n in DIM_SCHEMAS}


# ---------------------------------------------------------------- stored star

def add_missing_date_parts(spark: SparkSession, path: str) -> None:
    """Give a stored ``dim_date`` the five date-part columns if it lacks them.

    A table written before the parts existed is read with its own schema,
    the parts are derived from ``time_collect`` and the table is rewritten
    to a new location that then replaces the old one.
    """
    if not path_exists(spark, path):
        return
    present = set(spark.read.parquet(path).columns)
    if all(n in present for n, _ in DATE_PART_FIELDS):
        return
    old = spark.read.parquet(path).select("date_id", "time_collect")
    staged = path.rstrip("/") + "__with_parts"
    wh.with_date_parts(old).write.mode("overwrite").parquet(staged)
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    src, dst = jvm.org.apache.hadoop.fs.Path(staged), jvm.org.apache.hadoop.fs.Path(path)
    fs = dst.getFileSystem(conf)
    backup = jvm.org.apache.hadoop.fs.Path(path.rstrip("/") + "__before_parts")
    fs.rename(dst, backup)
    fs.rename(src, dst)


def _read_fact(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """The fact with ``load_run``, the number of the folder that holds a row."""
    return spark.read.schema(FACT_STORED_SCHEMA).parquet(f"{warehouse_dir}/fact_book_sales")


def read_fact(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return _read_fact(spark, warehouse_dir).select(*FACT_COLUMNS)


def read_star(spark: SparkSession, warehouse_dir: str) -> Star:
    dims = {n: spark.read.schema(s).parquet(f"{warehouse_dir}/{n}") for n, s in DIM_SCHEMAS.items()}
    return Star(fact=read_fact(spark, warehouse_dir), **dims)


def loaded_batches(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """``load_batch`` of every batch in the fact."""
    create_tables(spark, warehouse_dir, {"fact_batches": FACT_BATCHES_SCHEMA})
    return spark.read.schema(FACT_BATCHES_SCHEMA).parquet(f"{warehouse_dir}/fact_batches").select("load_batch")


LOADERS = {
    "dim_author": lambda s, e: wh.load_party_dimension(s, e, "author"),
    "dim_publisher": lambda s, e: wh.load_party_dimension(s, e, "publisher"),
    "dim_supplier": lambda s, e: wh.load_party_dimension(s, e, "supplier"),
    "dim_category": wh.load_category_dimension,
    "dim_product": wh.load_product_dimension,
    "dim_date": wh.load_date_dimension,
}


#: All tables that loads and reports expect, with their columns.
WAREHOUSE_TABLES = {"staging_books": STAGING_SCHEMA, **DIM_SCHEMAS, "fact_book_sales": FACT_SCHEMA,
                    "data_quality_log": DATA_QUALITY_LOG_SCHEMA}


def create_tables(spark: SparkSession, location: str, schemas: dict[str, T.StructType]) -> list[str]:
    """Create each table that is absent, with its columns and no rows; returns the new ones' names."""
    absent = [n for n in schemas if not path_exists(spark, f"{location}/{n}")]
    for name in absent:
        if name == "fact_book_sales":
            spark.createDataFrame([], FACT_STORED_SCHEMA).write.partitionBy("load_run").parquet(f"{location}/{name}")
        else:
            spark.createDataFrame([], schemas[name]).write.parquet(f"{location}/{name}")
    return absent


def create_warehouse_tables(spark: SparkSession, location: str) -> DataFrame:
    """Create the staging table, the star schema and the quality log where absent.

    Reports for each table whether this call created it, its number of rows and its
    columns in ascending order.  Tables that exist are left as they are.
    """
    created = create_tables(spark, location, WAREHOUSE_TABLES)
    report = None
    for name, schema in WAREHOUSE_TABLES.items():
        path = f"{location}/{name}"
        try:
            columns = [c for c in spark.read.parquet(path).columns if c != "load_run"]  # that is the fact's folders' name
        except AnalysisException:  # a partitioned table without a partition has no file to tell its columns
            columns = schema.fieldNames()
        row = spark.read.schema(schema).parquet(path).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.lit(name in created).alias("created"), "row_count",
            F.array(*map(F.lit, sorted(columns))).alias("column_names"))
        report = row if report is None else report.union(row)
    return report


def load_dimension(spark: SparkSession, staging: DataFrame, warehouse_dir: str, name: str) -> None:
    """Append one dimension's new rows.  Ids are hashes of the keys; should two
    keys ever share one, the load fails instead of merging them."""
    path, schema = f"{warehouse_dir}/{name}", DIM_SCHEMAS[name]
    create_tables(spark, warehouse_dir, {name: schema})
    existing = spark.read.schema(schema).parquet(path)
    LOADERS[name](staging, existing).select(*schema.fieldNames()).write.mode("append").parquet(path)
    id_column = schema.fieldNames()[0]
    clash = spark.read.schema(schema).parquet(path).groupBy(id_column).count().where("count > 1").limit(5).collect()
    if clash:
        raise ValueError(f"{name}: several keys share an id: {clash}")


def number_files(spark: SparkSession, staging: DataFrame, warehouse_dir: str) -> DataFrame:
    """Add ``file_no`` to staging rows: the number under which the warehouse keeps their source file.

    Numbers are given once and stored, so a row has the same one in every later load.
    """
    path = f"{warehouse_dir}/source_files"
    schema = T.StructType([T.StructField("source_file", T.StringType()), T.StructField("file_no", T.LongType())])
    create_tables(spark, warehouse_dir, {"source_files": schema})
    known = spark.read.schema(schema).parquet(path)
    last = known.agg(F.max("file_no")).first()[0] or 0
    new = staging.select("source_file").distinct().join(known, "source_file", "left_anti")
    # One row per file, not per record, so a plain row number will do.
    numbered = new.select("source_file", (F.row_number().over(Window.orderBy("source_file")) + last).cast("long").alias("file_no"))
    numbered.write.mode("append").parquet(path)
    return staging.join(spark.read.schema(schema).parquet(path), "source_file")


def load_batches(spark: SparkSession, staging: DataFrame, warehouse_dir: str, only_new: bool = True) -> bool:
    """Load staging batches into the warehouse; return whether anything was loaded.

    ``only_new`` skips batches that were loaded before, so a second
    run is a no-op; with ``only_new=False`` every batch of ``staging`` is
    reloaded (dimension appends are still insert-only, the batch's fact rows are
    replaced).  Absent tables are created, so they can be read after a load of nothing.
    """
    add_missing_date_parts(spark, f"{warehouse_dir}/dim_date")
    done = loaded_batches(spark, warehouse_dir)
    if only_new:
        staging = staging.join(F.broadcast(done), "load_batch", "left_anti")
    if staging.isEmpty():
        create_tables(spark, warehouse_dir, DIM_SCHEMAS | {"fact_book_sales": FACT_SCHEMA})
        return False
    # The rows are read once: dimensions, fact and row counts all come from this stored copy of the columns they use.
    work = fresh_work_dir(spark, "load")
    staging = store(number_files(spark, staging, warehouse_dir).drop("source_file", "sold_count"), f"{work}/staging")
    with ThreadPoolExecutor(len(DIM_SCHEMAS)) as pool:  # six independent loads, so none waits for another's last task
        list(pool.map(lambda name: load_dimension(spark, staging, warehouse_dir, name), DIM_SCHEMAS))
    _load_fact(spark, staging, warehouse_dir, work)
    drop_stored(spark, work)
    return True


def _load_fact(spark: SparkSession, staging: DataFrame, warehouse_dir: str, work: str) -> None:
    """Write the fact rows of all batches in ``staging``, each to the folder that has it or, if it is new, to one more.

    A folder is written anew with the other batches that it holds.  New batches are listed last:
    after a failure they count as not loaded, and the next load writes the same folder again.
    """
    known = spark.read.schema(FACT_BATCHES_SCHEMA).parquet(f"{warehouse_dir}/fact_batches")
    last = known.agg(F.max("load_run")).first()[0]
    run = 0 if last is None else last + 1
    batches = store(staging.groupBy("load_batch").agg(F.count(F.lit(1)).alias("n")).join(known, "load_batch", "left")
                    .withColumn("load_run", F.coalesce("load_run", F.lit(run).cast("long"))), f"{work}/batches")
    rows = wh.fact_rows(staging).join(F.broadcast(batches.select("load_batch", "load_run")), "load_batch").select(*FACT_COLUMNS, "load_run")
    again = batches.where(F.col("load_run") < run).select("load_run").distinct()
    if not again.isEmpty():
        others = (_read_fact(spark, warehouse_dir).join(F.broadcast(again), "load_run")
                  .join(F.broadcast(batches.select("load_batch")), "load_batch", "left_anti").select(*rows.columns))
        rows = rows.union(store(others, f"{work}/others"))
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("load_run")
     .parquet(f"{warehouse_dir}/fact_book_sales"))
    _assert_fact_counts(spark, batches, warehouse_dir)
    batches.where(F.col("load_run") == run).select("load_batch", "load_run").write.mode("append").parquet(f"{warehouse_dir}/fact_batches")


def _assert_fact_counts(spark: SparkSession, batches: DataFrame, warehouse_dir: str) -> None:
    """Fact rows of every loaded batch must equal its staging rows."""
    runs = F.broadcast(batches.select("load_run").distinct())
    got = _read_fact(spark, warehouse_dir).join(runs, "load_run").groupBy("load_batch").agg(F.count(F.lit(1)).alias("n_fact"))
    mismatches = batches.join(got, "load_batch", "left").where(~F.col("n").eqNullSafe(F.col("n_fact"))).limit(5).collect()
    if mismatches:
        raise AssertionError(f"fact rows differ from staging rows for batches {mismatches}")


# ---------------------------------------------------------------- marts

def _write_month_partitioned(df: DataFrame, path: str, replace_all: bool) -> None:
    mode = "static" if replace_all else "dynamic"
    (df.hint("rebalance", "collect_year", "collect_month").write.mode("overwrite")
     .option("partitionOverwriteMode", mode)
     .partitionBy("collect_year", "collect_month").parquet(path))


def touched_months(staging: DataFrame) -> list[tuple[int, int]]:
    """Calendar months of the observations in ``staging`` (at most one entry
    per month of data, so the list is small)."""
    rows = (staging.where(F.col("time_collect").isNotNull())
            .select(F.year("time_collect").alias("y"), F.month("time_collect").alias("m"))
            .distinct().collect())
    return sorted((r.y, r.m) for r in rows)


def write_marts(spark: SparkSession, warehouse_dir: str,
                months: list[tuple[int, int]] | None = None,
                names: tuple[str, ...] = ("sales_mart", "top_10_monthly")) -> None:
    """Rebuild ``sales_mart`` and ``top_10_monthly``, or those of them in ``names``.

    With ``months=None`` both tables are fully replaced; otherwise only the
    listed month partitions are recomputed (from all facts of those months)
    and other partitions stay untouched.
    """
    star = read_star(spark, warehouse_dir)
    dim_date = star.dim_date
    if months is not None:
        if not months:
            return
        wanted = spark.createDataFrame(months, "collect_year int, collect_month int")
        dim_date = dim_date.join(F.broadcast(wanted), ["collect_year", "collect_month"], "left_semi")
    tables = {"sales_mart": lambda: marts.sales_mart(star.fact, dim_date, star.dim_category, star.dim_product, star.dim_author),
              "top_10_monthly": lambda: marts.top_10_monthly(star.fact, dim_date, star.dim_product)}
    for name in names:
        _write_month_partitioned(tables[name](), f"{warehouse_dir}/{name}", months is None)


def read_mart(spark: SparkSession, warehouse_dir: str, name: str = "sales_mart") -> DataFrame:
    """A stored mart; its schema is given, as an empty one has no file to take it from."""
    schema = SALES_MART_SCHEMA if name == "sales_mart" else TOP10_SCHEMA
    return spark.read.schema(schema).parquet(f"{warehouse_dir}/{name}").select(*schema.fieldNames())


def refresh_warehouse(spark: SparkSession, staging: DataFrame, warehouse_dir: str) -> bool:
    """Load the batches of ``staging`` not yet in the warehouse, then recompute
    the mart months they touch.  A second run finds no new batch and does
    nothing.  Returns whether anything was loaded."""
    new = staging.join(F.broadcast(loaded_batches(spark, warehouse_dir)), "load_batch", "left_anti")
    months = touched_months(new)
    if not load_batches(spark, new, warehouse_dir, only_new=False):
        return False
    first_build = not path_exists(spark, f"{warehouse_dir}/sales_mart")
    write_marts(spark, warehouse_dir, None if first_build else months)
    return True


def build_warehouse(spark: SparkSession, staging_path: str, warehouse_dir: str) -> Star:
    """Full build from one staging table: load every batch, build both marts."""
    staging = read_staging(spark, staging_path, with_row_ref=True)
    load_batches(spark, staging, warehouse_dir)
    write_marts(spark, warehouse_dir)
    return read_star(spark, warehouse_dir)
