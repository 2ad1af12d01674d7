"""Metrics of micro-batches with copies and bad payloads, a restart and a rerun.  The records are made up."""

from pyspark.sql import functions as F

from tomeflow.schemas import LANDING_SCHEMA
from tomeflow.streaming import metrics


def frame(spark, rows):
    given = spark.createDataFrame([(i, f"2024-01-{day:02} 00:00:00", "crawler", p) for i, day, p in rows],
                                  "record_id long, arrived_at string, source string, payload string")
    return given.select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in LANDING_SCHEMA))


def test_each_row_is_new_a_copy_or_bad(spark, tmp_path):
    first = frame(spark, [(1, 1, "{}"), (1, 2, "{}"), (2, 3, "[1]"), (3, 4, '{"title": "T"}')])
    second = frame(spark, [(1, 5, "{}"), (2, 6, "[1]"), (4, 7, "{}"), (4, 7, "{}"), (5, 8, "{cut")])
    for rows in (first, second):
        rows.coalesce(1).write.mode("append").parquet(f"{tmp_path}/landing")
        metrics.start_metrics(spark, *(f"{tmp_path}/{name}" for name in ("landing", "metrics", "ids", "checkpoint"))).awaitTermination()
    want = [(0, 1, 4, 4, 2, 1, 1), (1, 5, 8, 5, 1, 3, 1)]
    read = lambda: [(r[0], r[1].day, r[2].day, *r[3:]) for r in metrics.read_metrics(spark, f"{tmp_path}/metrics").orderBy("batch_id").collect()]
    assert read() == want
    metrics.measure_batch(first, 0, f"{tmp_path}/metrics", f"{tmp_path}/ids")  # as after a failure
    metrics.measure_batch(second, 1, f"{tmp_path}/metrics", f"{tmp_path}/ids")
    assert read() == want
