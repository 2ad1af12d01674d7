"""Category forecasts on sales written by hand, and their error on the small tables."""

from tomeflow.operators.forecast import forecast_category_sales
from tomeflow.plans import design_jobs

MART = "category_2 string, collect_year int, collect_month int, total_sold long"


def forecasts(spark, rows):
    return {tuple(r)[:3]: tuple(r)[3:] for r in forecast_category_sales(spark.createDataFrame(rows, MART)).collect()}


def test_mean_of_the_months_before(spark):
    rows = [("A", 2023, 11, 4), ("A", 2023, 11, 2), ("A", 2024, 1, 9), (None, 2023, 12, 8)]
    got = forecasts(spark, rows)
    assert got == {("A", 2023, 12): (6, 0), ("A", 2024, 1): (3, 9), ("A", 2024, 2): (5, None), ("A", 2024, 3): (5, None), ("A", 2024, 4): (5, None),
                   (None, 2023, 12): (0, 8), (None, 2024, 1): (4, 0), **{(None, 2024, m): (8 / 3, None) for m in (2, 3, 4)}}
    later = forecasts(spark, rows + [("A", 2024, 1, 100)])
    assert later["A", 2024, 1] == (3, 109) and later["A", 2023, 12] == got["A", 2023, 12]
    assert forecasts(spark, []) == {} and len(forecasts(spark, rows[:1])) == 3


def test_better_than_repeating_the_last_month(spark, small_dir):
    mart = design_jobs.net_sales_mart(spark, small_dir)
    sums = {(r[0], r[1] * 12 + r[2]): r[3] for r in mart.groupBy("category_2", "collect_year", "collect_month").sum("total_sold").collect()}
    error = repeated = 0
    for r in forecast_category_sales(mart).where("units_actual is not null").collect():
        error += abs(r.units_forecast - r.units_actual)
        repeated += abs(sums.get((r.category_2, r.forecast_year * 12 + r.forecast_month - 1), 0) - r.units_actual)
    assert 0 < error <= 0.8 * repeated
