"""Loading the designed warehouse: product versions and the fact that refers to them.

Layout under a folder::

    product_versions/                    (one row per version of a product)
    versioned_fact/elt_batch_id=N/       (one partition per staging batch)

``build_designed_warehouse`` writes nine tables, each in a folder of its name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tomeflow.operators import crawl, design, quality
from tomeflow.schemas import VERSIONED_FACT_SCHEMA
from tomeflow.session import fresh_work_dir, path_exists, store


def _changed_products(old: DataFrame, new: DataFrame) -> DataFrame:
    """Products whose versions begin on other days, or are numbered otherwise, than in the stored history."""
    keys = ["product_key", "version_number", "effective_date"]
    both = old.select(*keys, F.lit(1).alias("n")).union(new.select(*keys, F.lit(-1).alias("n")))
    return both.groupBy(*keys).agg(F.sum("n").alias("n")).where("n != 0").select("product_key").distinct()


def load_versioned_fact(spark: SparkSession, staging: DataFrame, folder: str, batches: list[int] | None = None) -> DataFrame:
    """Bring the product history up to date with all of ``staging`` and load its batches into the fact.

    With ``batches`` only these are loaded, and those that hold products whose versions late
    observations have moved; their facts would refer to the wrong version otherwise.
    A batch that is loaded again replaces its rows.  Returns the stored fact.
    """
    work = fresh_work_dir(spark, "versions")
    history_path, fact_path = f"{folder}/product_versions", f"{folder}/versioned_fact"
    versions = store(design.daily_versions(staging), f"{work}/days")
    history = store(design.version_history(versions), f"{work}/history")
    wanted = staging
    if batches is not None and path_exists(spark, history_path):
        moved = _changed_products(spark.read.schema(history.schema).parquet(history_path), history)
        rows = versions.join(moved, "product_key", "left_semi").select("product_key", "day")
        keyed = staging.select(design.url_slug_segment("url").alias("product_key"), F.to_date("time_collect").alias("day"), "load_batch")
        stale = store(keyed.join(rows, ["product_key", "day"], "left_semi").select("load_batch").distinct(), f"{work}/stale")
        wanted = staging.where(F.col("load_batch").isin(batches)).union(
            staging.where(~F.col("load_batch").isin(batches)).join(F.broadcast(stale), "load_batch", "left_semi").select(*staging.columns))
    elif batches is not None:
        wanted = staging.where(F.col("load_batch").isin(batches))
    history.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(history_path)
    fact = design.versioned_fact(wanted, versions).hint("rebalance", "elt_batch_id")
    mode = "dynamic" if path_exists(spark, fact_path) else "static"
    fact.write.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy("elt_batch_id").parquet(fact_path)
    return spark.read.schema(VERSIONED_FACT_SCHEMA).parquet(fact_path)


#: The dimension, and its key columns, that the fact's columns of the same names refer to.
FACT_REFERENCES = {"dim_date": ["date_key"], "dim_product": ["product_key", "version_number"], "dim_author": ["author_id"],
                   "dim_publisher": ["publisher_id"], "dim_supplier": ["supplier_id"], "dim_category": ["category_id"]}


def unmatched_keys(tables: dict[str, DataFrame]) -> dict[str, int]:
    """How many keys of ``fact_sales`` don't have exactly one row in their dimension, for each dimension where some don't."""
    bad = {}
    for name, keys in FACT_REFERENCES.items():
        used = tables["fact_sales"].select(*keys).distinct()
        single = tables[name].groupBy(*keys).count().where("count = 1")
        if n := used.join(single, keys, "left_anti").count():
            bad[name] = n
    return bad


def build_designed_warehouse(spark: SparkSession, staging: DataFrame, holidays: DataFrame, attempts: DataFrame, rules: DataFrame,
                             folder: str) -> dict[str, DataFrame]:
    """Write the nine tables of the designed warehouse and return them by name.

    Authors, publishers, suppliers and categories have one row per key, so spellings that differ in case,
    accents or punctuation share it.  Observations are joined to their product version once and stored with
    their names; fact and dimensions all come from that copy.  A second build writes the same rows again.
    Fails if a key of the fact doesn't fit its dimension.
    """
    work = fresh_work_dir(spark, "designed-build")
    versions = store(design.daily_versions(staging), f"{work}/days")
    names = [F.nullif(F.trim(kind), F.lit("")).alias(f"{kind}_name") for kind in design.PARTIES]
    rows = store(design.versioned_fact(staging, versions, *map(design.party_key, design.PARTIES), *names,
                                       design.category_nodes().alias("category_nodes")), f"{work}/rows")
    first, last = versions.agg(F.min("day").cast("string"), F.max("day").cast("string")).first()
    made = {
        "fact_sales": rows.select("date_key", "product_key", "version_number", *(f"{kind}_id" for kind in design.PARTIES),
                                  F.element_at("category_nodes", -1)["category_id"].alias("category_id"),
                                  *VERSIONED_FACT_SCHEMA.fieldNames()[3:]),
        "dim_date": design.calendar_dimension(spark, first, last, holidays),
        "dim_product": design.version_history(versions),
        **{f"dim_{kind}": design.party_dimension(rows, kind) for kind in design.PARTIES},
        "dim_category": design.category_dimension(rows),
        "crawl_log": crawl.crawl_run_metrics(attempts),
        "data_quality_log": quality.quality_rule_results(staging, rules),
    }
    tables = {}
    for name, table in made.items():
        table.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{folder}/{name}")
        tables[name] = spark.read.schema(table.schema).parquet(f"{folder}/{name}")
    if bad := unmatched_keys(tables):
        raise ValueError(f"keys of the fact without exactly one dimension row: {bad}")
    return tables
