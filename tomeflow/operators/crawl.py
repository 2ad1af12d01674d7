"""The crawl's run log, and the work list of the next crawl."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tomeflow.operators import clean

#: Attributes that a staged book should have; without one its page is worth another visit.
WANTED_FIELDS = ["publisher", "supplier", "category_2", "publish_year", "page_count", "weight", "rating"]


def crawl_run_metrics(attempts: DataFrame) -> DataFrame:
    """Time span, page range, outcome counts, throughput and status per run.

    Shipped-twice log rows share their attempt_id and are dropped first; the
    per-run aggregate is partial, so a run holding most attempts is reduced
    map-side.
    """
    a = attempts.dropDuplicates(["attempt_id"])
    count_status = lambda s: F.count_if(F.col("status") == s).cast("bigint")
    runs = a.groupBy("run_id").agg(
        F.min("started_at").alias("start_time"),
        F.max(F.coalesce("ended_at", "started_at")).alias("end_time"),
        F.min("category_path").alias("category_crawled"),
        F.min("page_no").alias("_p0"), F.max("page_no").alias("_p1"),
        F.count(F.lit(1)).alias("total_found"),
        count_status("inserted").alias("inserted"), count_status("updated").alias("updated"),
        count_status("skipped").alias("skipped"), count_status("failed").alias("failed"))
    dur = F.expr("timestampdiff(SECOND, start_time, end_time)").cast("bigint")
    done = F.col("inserted") + F.col("updated")
    runs = runs.withColumn("duration_seconds", dur)
    return runs.select(
        "run_id", "start_time", "end_time", "duration_seconds", "category_crawled",
        F.concat_ws("-", F.col("_p0").cast("string"), F.col("_p1").cast("string")).alias("page_range"),
        "total_found", "inserted", "updated", "skipped", "failed",
        F.try_divide(done.cast("double"), F.when(F.col("duration_seconds") != 0, F.col("duration_seconds")))
        .alias("records_per_second"),
        F.try_divide(F.col("duration_seconds").cast("double"), F.when(done != 0, done)).alias("seconds_per_record"),
        F.when(F.col("failed") == 0, "SUCCESS").when(done == 0, "FAILED").otherwise("PARTIAL").alias("status"))


def plan_recrawl(links: DataFrame, attempts: DataFrame, staging: DataFrame, fetches: DataFrame) -> DataFrame:
    """Product pages to visit next, with the reasons: never staged, failed last time, or attributes still missing.

    A page is a url without its query string; ``links`` are urls found on listing pages.  An attribute is missing if no
    staged row of the page has it.  Pages whose latest fetch was answered with 404 are left out.
    All four inputs meet in one partial aggregate by page, so a page with very many rows is no burden.
    """
    page = F.substring_index("url", "?", 1).alias("page_url")
    has = [(~clean.missing_value(c)).alias(f"has_{c}") for c in WANTED_FIELDS]
    facts = (links.select(page, F.lit(True).alias("linked"))
             .unionByName(attempts.select(page, F.struct("started_at", "attempt_id", "status").alias("attempt")), allowMissingColumns=True)
             .unionByName(fetches.select(page, F.struct("fetched_at", "page_id", "http_status").alias("fetch")), allowMissingColumns=True)
             .unionByName(staging.select(page, F.lit(True).alias("staged"), "time_collect", *has), allowMissingColumns=True))
    latest = ["linked", "attempt", "fetch", "staged", "time_collect", *(f"has_{c}" for c in WANTED_FIELDS)]
    pages = facts.where("page_url != ''").groupBy("page_url").agg(*(F.max(c).alias(c) for c in latest))
    missing = F.array_compact(F.array(*(F.when(F.col("staged") & ~F.col(f"has_{c}"), F.lit(c)) for c in WANTED_FIELDS)))
    reasons = F.array_compact(F.array(F.when(F.col("linked") & F.col("staged").isNull(), "new"),
                                      F.when(F.col("attempt.status") == "failed", "failed"),
                                      F.when(F.size("missing_fields") > 0, "incomplete")))
    return (pages.where(~F.col("fetch.http_status").eqNullSafe(404)).withColumn("missing_fields", missing)
            .select("page_url", reasons.alias("reasons"), "missing_fields", F.col("time_collect").alias("last_collected"))
            .where(F.size("reasons") > 0))
