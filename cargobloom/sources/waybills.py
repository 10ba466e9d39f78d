"""Order lines completed from other lines that flew on the same air waybill."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargobloom.functions.isoweek import iso_week_start
from cargobloom.functions.text import strip_ws
from cargobloom.schema import UNKNOWN_COUNTRY
from cargobloom.sources.cell_checks import is_blank
from cargobloom.sources.order_lines import with_shipment_id

#: What a waybill's lines have in common, with the columns that hold it.
FACTS = {
    "market": ("iata_code", "country"),
    "week": ("delivery_year", "delivery_week"),
    "customer": ("customer_name",),
    "origin": ("supply_source_name",),
}


def repair_lines(lines: DataFrame) -> DataFrame:
    """Normalized lines with missing facts filled from their waybill, and `filled`, the names of the facts filled.

    A fact is filled if all lines of the waybill that have it agree, and stays as it is otherwise. Only lines with a missing fact are
    joined with their waybills, so neither a waybill with very many lines nor lines without one gather in one task.
    """
    missing = {
        "market": F.col("country") == UNKNOWN_COUNTRY,
        "week": iso_week_start(F.col("delivery_year"), F.col("delivery_week")).isNull(),
        "customer": is_blank(F.col("customer_name")),
        "origin": is_blank(F.col("supply_source_name")),
    }
    waybill = strip_ws(F.col("awb_number"))
    incomplete = F.coalesce(waybill != "", F.lit(False)) & reduce(or_, missing.values())
    known = lines.where(waybill != "").select(
        waybill.alias("_waybill"), *[F.when(~missing[f], F.struct(*columns)).alias(f) for f, columns in FACTS.items()]
    )
    shared = known.groupBy("_waybill").agg(*[F.when(F.min(f) == F.max(f), F.min(f)).alias(f"_{f}") for f in FACTS])
    fill = {f: missing[f] & F.col(f"_{f}").isNotNull() for f in FACTS}
    filled = lines.where(incomplete).withColumn("_waybill", waybill).join(shared, "_waybill", "left").withColumns({
        "filled": F.concat_ws(", ", *[F.when(fill[f], F.lit(f)) for f in FACTS]),
        **{c: F.when(fill[f], F.col(f"_{f}.{c}")).otherwise(F.col(c)) for f, columns in FACTS.items() for c in columns},
    })
    return lines.where(~incomplete).withColumn("filled", F.lit("")).unionByName(
        with_shipment_id(filled).select(*lines.columns, "filled")
    )
