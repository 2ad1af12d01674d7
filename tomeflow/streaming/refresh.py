"""A landing stream that keeps the warehouse and its marts up to date.

Every micro-batch goes through three steps: its accepted records are staged as one
load batch, that batch is loaded into the star schema, and the months it touches
are computed again.  Each step replaces what it wrote before, so a micro-batch that
stopped between two steps is simply run again, from the first one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tomeflow.plans import warehouse
from tomeflow.sources.staging import read_staging
from tomeflow.streaming import ingest


def refresh_with(batch: DataFrame, batch_id: int, staging_path: str, quarantine_path: str, warehouse_dir: str) -> None:
    """Stage one micro-batch, load it, and refresh the months that it touches in both marts."""
    spark, load_batch = batch.sparkSession, ingest.FIRST_LOAD_BATCH + batch_id
    ingest.process_batch(batch, batch_id, staging_path, quarantine_path)
    staged = read_staging(spark, staging_path, with_row_ref=True).where(F.col("load_batch") == load_batch)
    if warehouse.load_batches(spark, staged, warehouse_dir, only_new=False):
        warehouse.write_marts(spark, warehouse_dir, warehouse.touched_months(staged))


def start_refresh(spark: SparkSession, landing_dir: str, staging_path: str, quarantine_path: str, warehouse_dir: str,
                  checkpoint_dir: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream over a warehouse whose marts exist; it stops once the files present at start are processed."""
    stream = ingest.read_landing(spark, landing_dir, max_files_per_trigger)
    return (stream.writeStream.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True)
            .foreachBatch(lambda batch, i: refresh_with(batch, i, staging_path, quarantine_path, warehouse_dir)).start())
