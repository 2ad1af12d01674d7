"""The daily run: fetched pages to staging, quality gate, star schema, marts and BI files, with a log row per step.

Layout under a folder::

    staging_books/load_batch=N/   records of fetched pages, beside the staging table that is given
    staged_pages/load_batch=N/    the pages they come from
    clean/R/ quarantine/R/        staging rows that run R let through, and those that it held back
    warehouse/R/                  star schema and marts
    bi_files/R/                   the five extracts
    etl_log/                      one row per step of each run

A run writes to folders of its own.  They count once the log says that their step succeeded, so a step that
fails leaves everything as the last successful run wrote it, and the next run does the work again.  As a new row can
put an older one into quarantine, for example by repeating its key, each run builds the star schema from all clean rows.
Folders of earlier runs stay; delete them when nobody reads them any more.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tomeflow.operators import quality
from tomeflow.plans import page_jobs, snapshots, warehouse
from tomeflow.schemas import L, S, TS, struct
from tomeflow.session import fresh_work_dir, tune
from tomeflow.sources.staging import read_staging
from tomeflow.sources.tables import read_table, table_path

ETL_LOG_SCHEMA = struct(("run", L), ("etl_step", S), ("status", S), ("message", S), ("started_at", TS), ("ended_at", TS), ("load_batch", L))
STAGED_PAGES_SCHEMA = struct(("page_id", L), ("load_batch", L))
DEFAULT_RUN_TS = "2026-01-01 00:00:00"


def read_log(spark: SparkSession, folder: str) -> DataFrame:
    warehouse.create_tables(spark, folder, {"etl_log": ETL_LOG_SCHEMA})
    return spark.read.schema(ETL_LOG_SCHEMA).parquet(f"{folder}/etl_log")


def last_success(spark: SparkSession, folder: str, step: str) -> int | None:
    """Number of the run whose tables or files of ``step`` count."""
    return read_log(spark, folder).where((F.col("etl_step") == step) & (F.col("status") == "SUCCESS")).agg(F.max("run")).first()[0]


def _staged(spark: SparkSession, folder: str, name: str, schema: T.StructType, batches: list[int]) -> DataFrame:
    """Rows of a table under ``folder`` that belong to successfully staged batches."""
    if not batches:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{folder}/{name}").where(F.col("load_batch").isin(batches))


def run_daily(spark: SparkSession, staging: DataFrame, pages: DataFrame, rules: DataFrame, folder: str, run_ts: str) -> DataFrame:
    """Carry all pages not staged by an earlier run through to the BI files; returns the sales mart.

    A failing step is logged, ends the run and raises its error.
    """
    log = read_log(spark, folder).collect()  # a few rows per day
    run = 1 + max((r.run for r in log), default=0)
    batches = [r.load_batch for r in log if r.status == "SUCCESS" and r.load_batch is not None]
    clean, quarantine, stored, work = f"{folder}/clean/{run}", f"{folder}/quarantine/{run}", f"{folder}/warehouse/{run}", fresh_work_dir(spark, "daily")

    def step(name: str, act: Callable[[], tuple[str, int | None]]) -> None:
        started, status, batch = dt.datetime.now(), "FAILED", None
        try:
            message, batch = act()
            status = "SUCCESS"
        except Exception as error:
            message = f"{type(error).__name__}: {error}"[:2000]
            raise
        finally:
            row = (run, name, status, message, started, dt.datetime.now(), batch)
            spark.createDataFrame([row], ETL_LOG_SCHEMA).write.mode("append").parquet(f"{folder}/etl_log")

    def stage_pages() -> tuple[str, int | None]:
        new = pages.join(_staged(spark, folder, "staged_pages", STAGED_PAGES_SCHEMA, batches).select("page_id"), "page_id", "left_anti")
        new = new.select(*pages.columns)
        if page_jobs.fetched_pages(new, listing=False).isEmpty():
            return "no new pages", None
        batch = 1 + max([staging.agg(F.max("load_batch")).first()[0] or 0, *batches])
        _, skipped = page_jobs.pages_to_staging(spark, new, f"{folder}/staging_books", batch)
        (new.select("page_id", F.lit(batch).cast("long").alias("load_batch")).distinct().write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("load_batch").parquet(f"{folder}/staged_pages"))
        batches.append(batch)
        return ", ".join(f"{name}: {n}" for name, n in skipped.items()), batch

    def judge() -> tuple[str, None]:
        every = staging.unionByName(_staged(spark, folder, "staging_books", staging.schema, batches))
        outcomes = quality.gate(every, rules, clean, quarantine, work).groupBy("outcome").count().orderBy("outcome").collect()
        return ", ".join(f"{r[0]}: {r[1]}" for r in outcomes), None

    def load() -> tuple[str, None]:
        warehouse.load_batches(spark, read_staging(spark, clean, with_row_ref=True), stored)
        return f"fact rows: {warehouse.read_fact(spark, stored).count()}", None

    def write_marts() -> tuple[str, None]:
        warehouse.write_marts(spark, stored)
        return f"sales mart rows: {warehouse.read_mart(spark, stored).count()}", None

    def export() -> tuple[str, None]:
        files = snapshots.export_bi_bundle(warehouse.read_mart(spark, stored), f"{folder}/bi_files/{run}", run_ts).collect()
        return ", ".join(f"{r.file_name}: {r.row_count}" for r in files), None

    for name, act in (("stage_pages", stage_pages), ("quality_gate", judge), ("star_schema", load), ("marts", write_marts), ("bi_files", export)):
        step(name, act)
    return warehouse.read_mart(spark, stored)


def daily_warehouse_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first daily run over the stored pages and staging table, into a new folder; returns the sales mart."""
    pages, rules = (read_table(tune(spark), data_dir, name) for name in ("book_pages", "quality_rules"))
    staging = read_staging(spark, table_path(data_dir, "staging_books"))
    return run_daily(spark, staging, pages, rules, fresh_work_dir(spark, "daily_run"), DEFAULT_RUN_TS)
