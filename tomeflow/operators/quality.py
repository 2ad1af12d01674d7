"""Data-quality checks: table profiles, configured rules and warehouse
constraints.  Each check is one aggregate pass (or a few) whose output is a
small table; failing rows are never collected."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tomeflow.functions.keys import surrogate_key
from tomeflow.functions.text import strip_ws, try_cast
from tomeflow.schemas import CATEGORY_KEY, PRODUCT_KEY
from tomeflow.session import store

SAMPLE_SIZE = 5


def any_null(df: DataFrame) -> Column:
    """True when at least one top-level column is NULL."""
    cond = F.lit(False)
    for c in df.columns:
        cond = cond | F.col(c).isNull()
    return cond


def quality_profile(df: DataFrame, table_name: str, key: str, check_time: str) -> DataFrame:
    """total_records, rows with a NULL, and rows beyond the distinct non-NULL keys."""
    stats = df.agg(F.count(F.lit(1)).alias("total_records"),
                   F.count_if(any_null(df)).alias("null_count"),
                   F.count_distinct(key).alias("_keys"))
    return stats.select(
        F.lit(check_time).cast("timestamp_ntz").alias("check_time"), F.lit(table_name).alias("table_name"),
        "total_records", "null_count", (F.col("total_records") - F.col("_keys")).alias("duplicate_count"),
        F.lit(None).cast("string").alias("notes"))


def with_log_id(profile: DataFrame) -> DataFrame:
    return profile.select(surrogate_key("check_time", "table_name").alias("log_id"), "*")


def rule_failure(rule) -> Column:
    """Failure predicate of one configured rule (a row of quality_rules) that looks at single rows."""
    c = F.col(rule["column_name"])
    kind = rule["check_kind"]
    if kind == "not_null":
        return c.isNull()
    if kind == "not_blank":
        return c.isNull() | (strip_ws(c.cast("string")) == "")
    if kind == "range":
        v = try_cast(c, "double")
        bad = v.isNull()
        if rule["min_value"] is not None:
            bad = bad | (v < F.lit(rule["min_value"]))
        if rule["max_value"] is not None:
            bad = bad | (v > F.lit(rule["max_value"]))
        return bad
    if kind == "pattern":
        return c.isNull() | ~c.cast("string").rlike(rule["pattern"])
    raise ValueError(f"unknown check kind {kind!r}")


def repeated_values(df: DataFrame, column: str) -> DataFrame:
    """Values of a column that several rows have, with their number and one url of them."""
    return (df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value"))
            .agg(F.count(F.lit(1)).alias("n"), F.min("url").alias("url")).where("n > 1"))


def quality_rule_results(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Checked, passed, failed, failure rate and up to five failing urls per rule.

    The rule set is configuration (a few rows) and is read on the driver to
    build one predicate per rule; these are counted in one aggregate over the
    data.  Uniqueness rules are counted from the number of rows of each value, a
    partial aggregate, so no row is looked up again and a hot value does no harm.
    Samples keep a few of the smallest failing urls per rule through a ranked
    window whose limit Spark applies before the shuffle.
    """
    spec = [r.asDict() for r in rules.orderBy("rule_id").collect()]
    by_row = {r["rule_id"]: F.coalesce(rule_failure(r), F.lit(False)) for r in spec if r["check_kind"] != "unique"}
    rule = lambda rid: F.lit(rid).cast("bigint").alias("rule_id")
    counts = df.agg(F.count(F.lit(1)).alias("_checked"), *[F.count_if(f).alias(f"f{rid}") for rid, f in by_row.items()])
    failed = F.array(*[F.struct(rule(rid), F.col(f"f{rid}").alias("rows_failed")) for rid in by_row]
                     or [F.struct(rule(None), F.lit(0).cast("bigint").alias("rows_failed"))])
    long = counts.select(F.inline(failed))
    failing = df.select("url", F.explode(F.array_compact(F.array(*[F.when(f, rule(rid)) for rid, f in by_row.items()] or [rule(None)])))
                        .alias("rule_id"))
    for r in spec:
        if r["check_kind"] == "unique":
            again = repeated_values(df, r["column_name"])
            long = long.union(again.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n")).select(rule(r["rule_id"]), "n"))
            failing = failing.union(again.select("url", rule(r["rule_id"])))
    w = Window.partitionBy("rule_id").orderBy(F.col("url").asc_nulls_last())
    sample = (failing.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= SAMPLE_SIZE)
              .groupBy("rule_id").agg(F.sort_array(F.collect_list("url")).alias("failed_sample")))
    meta = rules.select("rule_id", "rule_name", "severity", "action")
    rate = F.when(F.col("_checked") > 0, F.round(F.col("rows_failed") * 100.0 / F.col("_checked"), 2)).otherwise(0.0)
    return (meta.join(long, "rule_id", "left").join(sample, "rule_id", "left").crossJoin(F.broadcast(counts.select("_checked"))).select(
        "rule_id", "rule_name", "severity", "action",
        F.col("_checked").alias("rows_checked"),
        (F.col("_checked") - F.col("rows_failed")).alias("rows_passed"),
        "rows_failed", rate.cast("double").alias("failure_rate"),
        F.coalesce("failed_sample", F.array().cast("array<string>")).alias("failed_sample")))


# ---------------------------------------------------------------- gate

def judge_rows(df: DataFrame, rules: DataFrame, work_dir: str) -> DataFrame:
    """Add ``outcome`` and ``failed_rules`` to every row.

    A row that fails a rule with action REJECT is quarantined, one that fails a
    FLAG rule is flagged, all others are accepted.  ``failed_rules`` names the
    failed rules of both kinds in the order of their ids.  Repeated values of
    a uniqueness rule are stored under ``work_dir`` before they are joined: with plain
    shuffles on both sides, Spark can split the rows of a value that many have.
    """
    spec = [r.asDict() for r in rules.where(F.col("action").isin("REJECT", "FLAG")).orderBy("rule_id").collect()]
    named = {"REJECT": [], "FLAG": []}
    data, every = df, []
    for r in spec:
        if r["check_kind"] == "unique":
            mark = f"_repeated_{r['rule_id']}"
            again = store(repeated_values(df, r["column_name"]).select(F.col("value").alias(mark)), f"{work_dir}/{mark}")
            data = data.join(again, F.col(r["column_name"]) == F.col(mark), "left")
            fails = F.col(mark).isNotNull()
        else:
            fails = F.coalesce(rule_failure(r), F.lit(False))
        every.append(F.when(fails, F.lit(r["rule_name"])))
        named[r["action"]].append(fails)
    some = lambda checks: F.exists(F.array(*checks), lambda x: x) if checks else F.lit(False)
    outcome = F.when(some(named["REJECT"]), "quarantined").when(some(named["FLAG"]), "flagged").otherwise("accepted")
    return data.select(*(df[c] for c in df.columns), outcome.alias("outcome"),
                       F.array_compact(F.array(*every)).cast("array<string>").alias("failed_rules"))


def gate(df: DataFrame, rules: DataFrame, clean_path: str, quarantine_path: str, work_dir: str) -> DataFrame:
    """Write the rows that may be loaded, unchanged, to one table and quarantined ones, with their failed
    rules, to another; returns all rows with their outcome."""
    judged = store(judge_rows(df, rules, work_dir), f"{work_dir}/judged")
    kept = F.col("outcome") != "quarantined"
    judged.where(kept).select(*df.columns).write.mode("overwrite").parquet(clean_path)
    judged.where(~kept).select(*df.columns, "failed_rules").write.mode("overwrite").parquet(quarantine_path)
    return judged


# ---------------------------------------------------------------- constraints

DIM_KEYS = {
    "dim_author": ("author_id", ["author_name"]),
    "dim_publisher": ("publisher_id", ["publisher_name"]),
    "dim_supplier": ("supplier_id", ["supplier_name"]),
    "dim_category": ("category_id", CATEGORY_KEY),
    "dim_product": ("product_id", PRODUCT_KEY),
    "dim_date": ("date_id", ["time_collect"]),
}
FACT_KEYS = ["product_id", "author_id", "publisher_id", "supplier_id", "category_id", "date_id"]
FK_TARGET = {"product_id": "dim_product", "author_id": "dim_author", "publisher_id": "dim_publisher",
             "supplier_id": "dim_supplier", "category_id": "dim_category", "date_id": "dim_date"}


def _repeated_rows(df: DataFrame, cols: list[str], null_counts: bool) -> DataFrame:
    """Rows whose value of ``cols`` occurs more than once (plus NULL ids)."""
    g = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    null_key = F.lit(False)
    if null_counts:
        for c in cols:
            null_key = null_key | F.col(c).isNull()
    return g.agg(F.coalesce(F.sum(F.when((F.col("_n") > 1) | null_key, F.col("_n"))), F.lit(0))
                 .cast("bigint").alias("violations"))


def check_constraints(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Violation counts of primary, unique, foreign-key and range constraints.

    Foreign keys are checked on the distinct key values of the fact (with
    their row counts) anti-joined to the dimension, so the fact is reduced
    map-side before any shuffle.
    """
    parts = []
    tables = dict(dims, fact_book_sales=fact)
    for name, df in tables.items():
        id_col = "fact_id" if name == "fact_book_sales" else DIM_KEYS[name][0]
        parts.append(_repeated_rows(df.select(id_col), [id_col], True)
                     .select(F.lit(f"pk_{name}").alias("constraint_name"), "violations"))
    for name, (_, key) in DIM_KEYS.items():
        parts.append(_repeated_rows(dims[name].select(*key), key, False)
                     .select(F.lit(f"uq_{name}").alias("constraint_name"), "violations"))
    for key in FACT_KEYS:
        counts = fact.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        dim_id = DIM_KEYS[FK_TARGET[key]][0]
        orphans = counts.join(dims[FK_TARGET[key]].select(F.col(dim_id).alias(key)), key, "left_anti")
        parts.append(orphans.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("violations"))
                     .select(F.lit(f"fk_{key}").alias("constraint_name"), "violations"))
    ranges = fact.agg(
        F.count_if((F.col("discount_percent") < 0) | (F.col("discount_percent") > 100)).alias("p"),
        F.count_if((F.col("rating") < 0) | (F.col("rating") > 5)).alias("r"))
    parts.append(ranges.select(F.lit("ck_discount_percent").alias("constraint_name"), F.col("p").alias("violations")))
    parts.append(ranges.select(F.lit("ck_rating").alias("constraint_name"), F.col("r").alias("violations")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
