"""How many units of each product the coming weeks will take.

Weeks are counted back from the last order. Each product has a model of its own: the
mean of its weekly units, in which a week counts half as much as one ``HALF_LIFE`` weeks
later. Weeks far above the product's usual one count only up to a limit, so that a single
bulk order doesn't raise the forecast. All products are fitted in one aggregation of
their weekly sums; one product has at most one row per week.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.columns import day_of
from shoplens.plans.common import shop
from shoplens.plans.fulfilment import placed_orders

HORIZON_WEEKS = 4
HALF_LIFE = 26
#: A week counts up to so many times the median of the weeks with sales, plus a few units.
USUAL_TIMES, USUAL_PLUS = 3, 3
_FADE = 0.5 ** (1 / HALF_LIFE)
_Z80 = 1.2816


def weekly_units(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """(product_id, age, units): units sold in each week with sales, the last one having
    age 0, and ``weeks``, how many full weeks the orders span. Orders from before the
    first full week are left out; returned or empty quantities count nothing."""
    orders = placed_orders(headers).select("order_id", day_of("placed_at").alias("day"))
    last, first = orders.select(F.max("day")).scalar(), orders.select(F.min("day")).scalar()
    dated = orders.select("order_id", F.floor(F.date_diff(last, "day") / 7).cast("int").alias("age"))
    units = F.sum(F.greatest(F.coalesce("quantity", F.lit(0)), F.lit(0)))
    weeks = F.greatest(F.floor((F.date_diff(last, first) + 1) / 7), F.lit(1)).cast("int")
    return lines.join(dated, "order_id").groupBy("product_id", "age").agg(units.alias("units")) \
        .withColumn("weeks", weeks).where("age < weeks")


def _faded(value) -> Column:
    """Sum over a product's weeks, later ones counting more."""
    return F.aggregate("sold", F.lit(0.0), lambda total, week: total + F.pow(F.lit(_FADE), week.age) * value(week))


def forecast_demand(products: DataFrame, headers: DataFrame, lines: DataFrame,
                    horizon: int = HORIZON_WEEKS) -> DataFrame:
    """(product_id, units_forecast, lower_80, upper_80) of each catalogue product for the
    ``horizon`` weeks after the last order. Products without sales get 0."""
    fitted = weekly_units(headers, lines).groupBy("product_id").agg(
        F.collect_list(F.struct("age", "units")).alias("sold"), F.max("weeks").alias("weeks"),
        (USUAL_TIMES * F.median("units") + USUAL_PLUS).alias("most"))
    weight = (1 - F.pow(F.lit(_FADE), "weeks")) / (1 - _FADE)
    capped = lambda week: F.least(week.units.cast("double"), F.col("most"))
    levels = fitted.select("product_id", (_faded(capped) / weight).alias("level"),
                           (_faded(lambda week: capped(week) * capped(week)) / weight).alias("square"))
    mean = F.coalesce("level", F.lit(0.0))
    spread = F.sqrt(F.greatest(F.coalesce("square", F.lit(0.0)) - mean * mean, F.lit(0.0)) * horizon)
    return products.select("product_id").distinct().join(levels, "product_id", "left").select(
        "product_id", (mean * horizon).alias("units_forecast"),
        F.greatest(mean * horizon - _Z80 * spread, F.lit(0.0)).alias("lower_80"),
        (mean * horizon + _Z80 * spread).alias("upper_80"))


def product_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units that each product will sell in the four weeks after the last order."""
    t = shop(spark, tables_dir)
    return forecast_demand(t.products, t.order_headers, t.distinct_lines())
