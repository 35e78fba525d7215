"""How many items of each product category will be sold in the coming months.

A category's sales of the last year are carried forward by the season: what the same
month was, in earlier years, to the year before the same forecast. The season is taken
over all categories, so that a small category doesn't follow its own chance swings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import month_number
from strata.plans.commerce import revenue
from strata.plans.commerce.raw import raw
from strata.session import materialize

AHEAD = 3  # months forecast at a time


def items_sold(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Items per category and purchase month (``month_no``) of recognised ``orders``, copies counted once."""
    months = orders.filter("order_purchase_month IS NOT NULL").dropDuplicates(["order_id"])
    return (
        items.join(months.select("order_id", month_number("order_purchase_month").alias("month_no")), "order_id")
        .groupBy("product_category_en", "month_no")
        .agg(F.count(F.lit(1)).alias("items"))
    )


def forecast_months(sold: DataFrame) -> DataFrame:
    """The months to forecast, each with ``known_to``, the first month whose sales the forecast may not see.

    The latest ``AHEAD`` months are forecast as if they had not happened yet, to score the
    method, and as many after them.
    """
    runs = "explode(array(latest - {n} + 1, latest + 1)) AS known_to".format(n=AHEAD)
    spans = sold.agg(F.max("month_no").alias("latest"), F.min("month_no").alias("earliest")).selectExpr("*", runs)
    return spans.selectExpr("*", f"explode(sequence(known_to, known_to + {AHEAD} - 1)) AS demand_no")


def seasons(sold: DataFrame, months: DataFrame) -> DataFrame:
    """Per month to forecast, what that month was to the mean month of the year before ``known_to``.

    Taken ``k`` years earlier for each ``k`` with a whole year of sales before it; 1 if there is none.
    """
    totals = sold.groupBy("month_no").agg(F.sum("items").alias("items")).filter("month_no IS NOT NULL")
    year = F.floor((F.col("known_to") - 1 - F.col("month_no")) / 12)  # 0: the year before the forecast
    whole_years = F.floor((F.col("known_to") - F.col("earliest")) / 12)
    same_month = (F.pmod(F.col("demand_no") - F.col("month_no"), F.lit(12)) == 0) & (year + 1 < whole_years)
    year_before = (year >= 1) & (year < whole_years)
    seen = months.join(totals, F.col("month_no") < F.col("known_to"), "left")
    lift = 12 * F.sum(F.when(same_month, F.col("items"))) / F.sum(F.when(year_before, F.col("items")))
    return seen.groupBy(*months.columns).agg(F.coalesce(lift, F.lit(1.0)).alias("season"))


def demand_forecast(sold: DataFrame) -> DataFrame:
    """Actual and forecast items per category for the latest months and the next ones.

    ``sold`` has one row per category and month (see ``items_sold``), so everything here is
    bounded by the calendar and the number of categories. Categories new since then have no
    sales to carry forward and get 0.
    """
    target = F.broadcast(seasons(sold, forecast_months(sold)))
    last_year = F.col("month_no").between(F.col("known_to") - 12, F.col("known_to") - 1)
    months_known = F.least(F.lit(12), F.greatest(F.lit(1), F.col("known_to") - F.col("earliest")))
    base = F.coalesce(F.sum(F.when(last_year, F.col("items"))), F.lit(0)) / months_known
    actual = F.coalesce(F.sum(F.when(F.col("month_no") == F.col("demand_no"), F.col("items"))), F.lit(0))
    return sold.crossJoin(target).groupBy("product_category_en", *target.columns).agg(base.alias("base"), actual.alias("sold")).select(
        "product_category_en",
        F.make_date(F.floor(F.col("demand_no") / 12).cast("int"), (F.col("demand_no") % 12 + 1).cast("int"), F.lit(1)).alias("demand_month"),
        F.when(F.col("demand_no") <= F.col("latest"), F.col("sold")).alias("actual_items"),
        (F.col("base") * F.col("season")).alias("forecast_items"),
    )


def category_demand_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items per category for each of the next three months, and the same forecast for the latest three."""
    lines = raw(spark, base_dir, "order_lines").dropDuplicates(["order_id", "order_item_id"])
    items = revenue.item_revenue(lines, revenue.catalog_from(spark, base_dir))
    return demand_forecast(materialize(items_sold(items, revenue.recognised(revenue.priced_from(spark, base_dir)))))
