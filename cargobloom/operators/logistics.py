"""Logistics views for one as-of ISO week: the five-week horizon, history and future.

The horizon is one week back to three ahead. Each view adds a plain
delivery_year predicate next to its week test so that a table partitioned by
delivery_year is pruned to the years the view can touch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cargobloom.functions.isoweek import iso_week_label, iso_week_start, monday_of, shift_week
from cargobloom.operators.calendar import with_week_start
from cargobloom.operators.shipments import key_totals, line_count
from cargobloom.schema import SUM_AMOUNT

# Horizon stages by week offset from the as-of week.
HORIZON_STAGES = (
    (-1, "Quality Follow-up"),
    (0, "Arrival Monitoring"),
    (1, "Dispatch Closure"),
    (2, "Document Review"),
    (3, "Advance Preview"),
)


def horizon_weeks(year: int, week: int) -> list[tuple[int, str, int, int]]:
    """(offset, stage, year, week) of the five horizon weeks."""
    return [(d, stage, *shift_week(year, week, d)) for d, stage in HORIZON_STAGES]


def stage_table(spark: SparkSession, year: int, week: int) -> DataFrame:
    """Five rows: offset, stage, the shifted (year, week) and its label."""
    schema = T.StructType([
        T.StructField("week_offset", T.IntegerType()), T.StructField("stage", T.StringType()),
        T.StructField("delivery_year", T.IntegerType()), T.StructField("delivery_week", T.IntegerType()),
    ])
    df = spark.createDataFrame(horizon_weeks(year, week), schema)
    y, w = F.col("delivery_year"), F.col("delivery_week")
    return df.withColumn("week_label", iso_week_label(y, w, iso_week_start(y, w)))


def horizon_lines(lines: DataFrame, year: int, week: int) -> DataFrame:
    """Lines of the five horizon weeks, tagged with week_offset and stage (a broadcast join
    to the five-row stage table)."""
    stages = stage_table(lines.sparkSession, year, week).drop("week_label")
    years = sorted({y for _, _, y, _ in horizon_weeks(year, week)})
    return lines.where(F.col("delivery_year").isin(years)).join(
        F.broadcast(stages), ["delivery_year", "delivery_week"]
    ).select(*lines.columns, "week_offset", "stage")


def _measures(*extra) -> list:
    return [
        F.count_if("complete").cast("bigint").alias("ships"),
        F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.sum("units"), F.lit(0)).cast(SUM_AMOUNT).alias("units"),
        F.coalesce(F.sum("fob"), F.lit(0)).cast(SUM_AMOUNT).alias("fob"),
        *extra,
    ]


def horizon_kpis(horizon: DataFrame) -> DataFrame:
    """One-row totals of the horizon: complete-key shipments, lines, units, FOB, countries."""
    keys = key_totals(horizon, ("country",))
    return keys.agg(*_measures(F.count_distinct("country").cast("bigint").alias("countries")))


def horizon_weekly_breakdown(horizon: DataFrame, year: int, week: int) -> DataFrame:
    """Per horizon week: stage, label and totals; always five rows."""
    keys = key_totals(horizon, ("week_offset", "country"))
    per = keys.groupBy("week_offset").agg(
        *_measures(F.count_distinct("country").cast("bigint").alias("countries"))
    )
    stages = stage_table(horizon.sparkSession, year, week)
    out = stages.join(F.broadcast(per), "week_offset", "left")
    return out.select(
        "week_offset", "stage", "delivery_year", "delivery_week", "week_label",
        *[F.coalesce(c, F.lit(0)).cast(t).alias(c) for c, t in
          (("ships", "bigint"), ("lines", "bigint"), ("units", SUM_AMOUNT), ("fob", SUM_AMOUNT),
           ("countries", "bigint"))],
    )


def destination_breakdown(horizon: DataFrame) -> DataFrame:
    """Horizon totals per (country, airport); shipments are distinct ids."""
    per = horizon.groupBy("country", "iata_code", "shipment_id").agg(
        line_count(horizon).alias("lines"), F.sum("total_quantity").alias("units"),
        F.sum("total_price").alias("fob"),
    )
    return per.groupBy("country", "iata_code").agg(
        F.count(F.lit(1)).cast("bigint").alias("ships"),
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("units").cast(SUM_AMOUNT).alias("units"),
        F.sum("fob").cast(SUM_AMOUNT).alias("fob"),
    )


def _drilldown(keys: DataFrame, sets: list[list[str]], names: list[str], cols: list[str], extra=()) -> DataFrame:
    """One grouping-sets pass over shipment-key totals, with a `level` name per set.

    Every key column of these drill-downs is non-null in its input, so a
    level is recognised by which key columns its rows leave null.
    """
    level = None
    for s, name in zip(sets, names):
        cond = F.lit(True)
        for c in cols:
            cond = cond & (F.col(c).isNotNull() if c in s else F.col(c).isNull())
        level = F.when(cond, name) if level is None else level.when(cond, name)
    out = keys.groupingSets(sets, *cols).agg(*_measures(*extra))
    return out.withColumn("level", level)


def destination_drilldown(week_lines: DataFrame) -> DataFrame:
    """Country -> airport -> shipment drill-down of one week's lines."""
    keys = key_totals(week_lines, ("country", "iata_code", "shipment_id"))
    cols = ["country", "iata_code", "shipment_id"]
    out = _drilldown(
        keys, [["country"], ["country", "iata_code"], cols], ["country", "airport", "shipment"], cols
    )
    return out.select("level", *cols, "ships", "lines", "units", "fob")


def history_lines(lines: DataFrame, year: int, week: int, only_year: int | None = None) -> DataFrame:
    """Lines of `year` and the year before whose week starts before the horizon's first Monday."""
    oy, ow = shift_week(year, week, -1)
    cutoff = monday_of(oy, ow)
    years = [only_year] if only_year is not None else [year, year - 1]
    return with_week_start(lines.where(F.col("delivery_year").isin(years))).where(
        F.col("week_start") < F.lit(cutoff)
    )


def history_kpis(history: DataFrame) -> DataFrame:
    """Per history year: shipments, lines, units, FOB and active weeks."""
    keys = key_totals(history)
    return keys.groupBy("delivery_year").agg(
        *_measures(F.count_distinct("delivery_week").cast("bigint").alias("weeks"))
    )


def history_drilldown(history: DataFrame) -> DataFrame:
    """Country -> airport -> week -> shipment drill-down of history lines."""
    keys = key_totals(history, ("country", "iata_code", "delivery_week", "shipment_id"))
    cols = ["country", "iata_code", "delivery_week", "shipment_id"]
    out = _drilldown(
        keys,
        [["country"], ["country", "iata_code"], ["country", "iata_code", "delivery_week"], cols],
        ["country", "airport", "week", "shipment"],
        cols,
        extra=(F.count_distinct("delivery_week").cast("bigint").alias("weeks"),),
    )
    return out.select("level", *cols, "ships", "lines", "units", "fob", "weeks")


def future_lines(lines: DataFrame, year: int, week: int) -> DataFrame:
    """Lines whose week starts after the Sunday of the horizon's last week; no upper bound."""
    ly, lw = shift_week(year, week, 3)
    cutoff = monday_of(ly, lw) + dt.timedelta(days=6)
    return with_week_start(lines.where(F.col("delivery_year") >= cutoff.year - 1)).where(
        F.col("week_start") > F.lit(cutoff)
    )


def future_kpis(future: DataFrame) -> DataFrame:
    """One-row totals of future lines; weeks_ahead counts week numbers, ignoring the year."""
    keys = key_totals(future)
    return keys.agg(*_measures(F.count_distinct("delivery_week").cast("bigint").alias("weeks_ahead")))


def future_drilldown(future: DataFrame) -> DataFrame:
    """Country -> week -> shipment (with its airport) drill-down of future lines."""
    keys = key_totals(future, ("country", "shipment_id"))
    cols = ["country", "delivery_year", "delivery_week", "shipment_id"]
    out = _drilldown(
        keys,
        [["country"], ["country", "delivery_year", "delivery_week"], cols],
        ["country", "week", "shipment"],
        cols,
        extra=(F.first("iata_code").alias("_iata"),),
    )
    return out.select(
        "level", *cols,
        F.when(F.col("level") == "shipment", F.col("_iata")).alias("iata_code"),
        "ships", "lines", "units", "fob",
    )


# Line detail columns of a shipment, in display order.
SHIPMENT_DETAIL_COLUMNS = (
    "shipment_id", "country", "iata_code", "crop_name", "variety_name", "product",
    "total_quantity", "total_price", "order_type",
)


def shipment_line_detail(lines: DataFrame) -> DataFrame:
    """Per line: its shipment and product detail, repeated lines kept."""
    return lines.select(*SHIPMENT_DETAIL_COLUMNS)
