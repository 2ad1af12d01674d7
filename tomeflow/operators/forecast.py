"""Forecasts of the units that each category will really sell."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def forecast_category_sales(mart: DataFrame, back: int = 6, ahead: int = 3, memory: int = 12) -> DataFrame:
    """Units per category for the ``ahead`` months after the mart's last and, to judge the method, for its last ``back``.

    A forecast is the mean of the category's up to ``memory`` months before, as monthly sales of single
    products come in jumps that a shorter mean would follow.  Months without sales count as 0.  ``mart`` has
    ``category_2`` (NULL is a category too), ``collect_year``, ``collect_month`` and ``total_sold``.
    """
    number = F.col("collect_year") * 12 + F.col("collect_month") - 1
    sums = mart.groupBy("category_2", number.alias("month")).agg(F.sum("total_sold").alias("units"))
    span = F.broadcast(mart.agg(F.min(number).alias("first"), F.max(number).alias("last")))  # one row
    empty = sums.select("category_2").distinct().crossJoin(span).select(
        "category_2", F.explode(F.sequence("first", F.col("last") + ahead)).alias("month"), F.lit(0).cast("long").alias("units"))
    months = (sums.union(empty).groupBy("category_2", "month").agg(F.sum("units").alias("units")).crossJoin(span)
              .withColumn("units_actual", F.when(F.col("month") <= F.col("last"), F.col("units"))))
    before = Window.partitionBy("category_2").orderBy("month").rowsBetween(-memory, -1)
    return (months.withColumn("units_forecast", F.avg("units_actual").over(before))
            .where((F.col("month") > F.col("last") - back) & (F.col("month") > F.col("first")))
            .select("category_2", F.floor(F.col("month") / 12).cast("int").alias("forecast_year"),
                    (F.col("month") % 12 + 1).cast("int").alias("forecast_month"), "units_forecast", "units_actual"))
