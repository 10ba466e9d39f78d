"""Shipment identity and counts.

A shipment is the set of lines sharing customer, ISO year and week, origin and
airport. Two counts exist on purpose: `ships` counts distinct complete keys
(a key with a null part is skipped) and `shipment_ids` counts distinct ids,
where a null part prints as "nan".
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargobloom.schema import SHIPMENT_KEYS
from cargobloom.sources.order_lines import with_shipment_id


def complete_key() -> Column:
    """True when no part of the shipment key is null."""
    cond = F.lit(True)
    for k in SHIPMENT_KEYS:
        cond = cond & F.col(k).isNotNull()
    return cond


def shipment_ids(lines: DataFrame) -> DataFrame:
    """One row per distinct shipment key (null parts kept) with its id and line count."""
    return lines.groupBy(*SHIPMENT_KEYS).agg(
        F.first("shipment_id").alias("shipment_id"),
        F.count(F.lit(1)).alias("n_lines"),
    ).select(*SHIPMENT_KEYS, "shipment_id", "n_lines")


def shipment_summary(lines: DataFrame) -> DataFrame:
    """One row per shipment (incomplete keys kept) with line count, units and FOB."""
    keys = ("shipment_id",) + SHIPMENT_KEYS + ("country",)
    return lines.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("total_quantity").alias("units"),
        F.sum("total_price").alias("fob"),
    ).withColumn("complete", complete_key()).select(*keys, "lines", "units", "fob", "complete")


def line_count(df: DataFrame) -> Column:
    """Number of order lines behind the rows of `df`: its `line_count` column summed when the
    rows are already aggregated lines, else the row count."""
    return F.sum("line_count") if "line_count" in df.columns else F.count(F.lit(1))


def shipment_grain(lines: DataFrame, group: tuple[str, ...] = ()) -> DataFrame:
    """Lines aggregated per group and shipment (key parts, id, country and airport kept),
    with `line_count`, and units and FOB under the line column names.

    Every logistics view can be computed from this grain exactly, so a report
    set can aggregate a line range once and derive all its views from it. The
    id follows from the key parts, so it is added after the aggregation.
    """
    keys = tuple(dict.fromkeys(group + SHIPMENT_KEYS + ("country",)))
    return with_shipment_id(lines.groupBy(*keys).agg(
        line_count(lines).alias("line_count"),
        F.sum("total_quantity").alias("total_quantity"),
        F.sum("total_price").alias("total_price"),
    ))


def key_totals(lines: DataFrame, group: tuple[str, ...] = ()) -> DataFrame:
    """Per group and shipment key: line count, units, FOB and key completeness.

    Counting shipments on this table is a plain count, so a report that needs
    shipments next to sums shuffles pre-aggregated keys rather than lines and
    never needs several distinct aggregates at once. Accepts lines or a
    `shipment_grain` of them.
    """
    keys = tuple(dict.fromkeys(group + SHIPMENT_KEYS))
    return lines.groupBy(*keys).agg(
        line_count(lines).alias("lines"),
        F.sum("total_quantity").alias("units"),
        F.sum("total_price").alias("fob"),
    ).withColumn("complete", complete_key())


def shipment_count(lines: DataFrame) -> DataFrame:
    """Complete-key shipments, distinct ids and line count, in one row.

    Lines are first reduced to (shipment_id, key) groups; a complete key is one
    group, so `ships` is a plain count over them and only the id count needs a
    distinct aggregate, over already reduced rows.
    """
    groups = lines.groupBy("shipment_id", *SHIPMENT_KEYS).agg(F.count(F.lit(1)).alias("lines"))
    return groups.agg(
        F.count_if(complete_key()).cast("bigint").alias("ships"),
        F.count_distinct("shipment_id").cast("bigint").alias("shipment_ids"),
        F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("lines"),
    )
