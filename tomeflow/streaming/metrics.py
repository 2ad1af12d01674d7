"""What each micro-batch of the landing stream brought: new records, copies and bad payloads.

Every micro-batch stores its metrics row and the ids that were new in it, both in a
folder of its own which a rerun replaces.  A record counts as a copy if an
earlier micro-batch has its id; of the stored tables only that one column is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tomeflow.operators import clean
from tomeflow.schemas import INGEST_METRICS_SCHEMA, LANDING_SCHEMA
from tomeflow.session import path_exists


def measure_batch(batch: DataFrame, batch_id: int, metrics_path: str, ids_path: str) -> None:
    """Store one micro-batch's metrics and its new ids."""
    spark = batch.sparkSession

    def write(rows: DataFrame, path: str) -> None:
        (rows.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))

    ids = batch.groupBy("record_id").agg(F.count(F.lit(1)).alias("times"), F.min("arrived_at").alias("first"),
                                         F.max("arrived_at").alias("last"), F.first("payload").alias("payload"))
    known = spark.createDataFrame([], "record_id long")
    if path_exists(spark, ids_path):
        stored = spark.read.schema("record_id long, is_object boolean, batch_id long").parquet(ids_path)
        known = stored.where(F.col("batch_id") < batch_id).select("record_id")
    write(clean.parse_payloads(ids.join(known, "record_id", "left_anti")).select("record_id", "is_object"), ids_path)
    new = spark.read.schema("record_id long, is_object boolean, batch_id long").parquet(ids_path).where(F.col("batch_id") == batch_id)
    fresh = new.agg(F.count_if("is_object").alias("accepted"), F.count_if(~F.col("is_object")).alias("quarantined"))
    every = ids.agg(F.min("first").alias("first_arrived"), F.max("last").alias("last_arrived"), F.sum("times").alias("received"))
    write(every.crossJoin(fresh).where("received > 0").select(  # one row each
        "first_arrived", "last_arrived", "received", "accepted",
        (F.col("received") - F.col("accepted") - F.col("quarantined")).alias("duplicate"), "quarantined"), metrics_path)


def start_metrics(spark: SparkSession, landing_dir: str, metrics_path: str, ids_path: str, checkpoint_dir: str,
                  max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Measure the landing files as a stream; it stops once the files present at start are processed."""
    reader = spark.readStream.schema(LANDING_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return (reader.parquet(landing_dir).writeStream.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True)
            .foreachBatch(lambda batch, i: measure_batch(batch, i, metrics_path, ids_path)).start())


def read_metrics(spark: SparkSession, metrics_path: str) -> DataFrame:
    return spark.read.schema(INGEST_METRICS_SCHEMA).parquet(metrics_path).select(*INGEST_METRICS_SCHEMA.fieldNames())
