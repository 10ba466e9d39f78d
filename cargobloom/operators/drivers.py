"""What drives a market's year-over-year change: prices, volume, the mix of crops, or crops gained and lost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargobloom.functions.text import strip_ws
from cargobloom.schema import SUM_AMOUNT


def fob_change_drivers(scoped: DataFrame, year: int) -> DataFrame:
    """Per country, FOB of `year` and the year before, and the four effects that add up to the change.

    Crops with units in both years are comparable. Over these, the price effect is what this year's units cost more than at
    last year's unit prices, the volume effect what last year's average unit would have brought for the change in
    units, and the mix effect what remains: more units of dearer or cheaper crops. Other crops make the range effect.
    """
    def of(column: str, y: int) -> Column:
        return F.coalesce(F.sum(F.when(F.col("delivery_year") == y, F.col(column))), F.lit(0)).cast(SUM_AMOUNT)

    crops = (
        scoped.where(F.col("delivery_year").isin(year, year - 1))
        .groupBy("country", strip_ws(F.coalesce("crop_name", F.lit(""))).alias("crop"))
        .agg(of("total_price", year).alias("v1"), of("total_price", year - 1).alias("v0"),
             of("total_quantity", year).alias("q1"), of("total_quantity", year - 1).alias("q0"))
        .withColumn("comparable", F.expr("q1 > 0 and q0 > 0"))
    )

    def total(value: Column, comparable: bool = True) -> Column:
        return F.coalesce(F.sum(F.when(F.col("comparable") == comparable, value)), F.lit(0)).cast("double")

    v1, v0, q1, q0 = (F.col(c).cast("double") for c in ("v1", "v0", "q1", "q0"))
    sums = crops.groupBy("country").agg(
        F.sum("v1").cast(SUM_AMOUNT).alias("fob_cur"), F.sum("v0").cast(SUM_AMOUNT).alias("fob_prev"),
        total(F.col("v1")).alias("new"), total(F.col("v0")).alias("old"), total(F.col("q1")).alias("units"), total(F.col("q0")).alias("old_units"),
        total(q1 * F.try_divide(v0, q0)).alias("at_old_prices"), total(F.col("v1") - F.col("v0"), comparable=False).alias("range"),
    ).withColumn("at_old_average", F.coalesce(F.try_divide(F.col("old") * F.col("units"), F.col("old_units")), F.lit(0.0)))
    return sums.select(
        "country", "fob_cur", "fob_prev",
        F.round(F.col("new") - F.col("at_old_prices"), 2).alias("price_effect"),
        F.round(F.col("at_old_average") - F.col("old"), 2).alias("volume_effect"),
        F.round(F.col("at_old_prices") - F.col("at_old_average"), 2).alias("mix_effect"),
        F.round("range", 2).alias("range_effect"),
    )
