"""Cells of order lines that normalization can't use, listed for those who correct the workbooks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargobloom.functions.airports import airport_code
from cargobloom.functions.cells import coerce_cells
from cargobloom.functions.isoweek import iso_week_start
from cargobloom.functions.text import numeric_text, strip_ws
from cargobloom.schema import LINE_AMOUNT, REQUIRED_COLUMNS
from cargobloom.sources.uploads import current_files


def is_blank(cell: Column) -> Column:
    """Whether a cell is null or holds only white space."""
    return F.coalesce(strip_ws(cell) == "", F.lit(True))


def _no_amount(name: str) -> Column:
    """Whether an amount reads as 0 only because its cell isn't a number or is too large."""
    return (F.col(f"{name}_typed") == 0) & numeric_text(F.col(name)).try_cast(LINE_AMOUNT).isNull()


def unusable_cells(order_lines: DataFrame, upload_files: DataFrame, airports: DataFrame) -> DataFrame:
    """Cells of current uploads that reports read as zero, null or Unknown, one row per upload, column and cell text.

    A week is checked against its line's year, so the same text can be wrong on some lines only; `lines` counts those.
    Lines are unpivoted to their unusable cells alone, which are few, before anything is grouped.
    """
    lines = order_lines.select("file_id", *REQUIRED_COLUMNS).join(current_files(upload_files), "file_id")
    typed = coerce_cells(lines, ("delivery_year", "delivery_week"), ("total_quantity", "total_price"), "_typed")
    known = airports.select("iata_code", F.lit(True).alias("_known"))
    year, week = F.col("delivery_year_typed"), F.col("delivery_week_typed")
    year_exists = F.coalesce(year.between(1, 9999), F.lit(False))
    unusable = {
        "delivery_year": ~year_exists,
        "delivery_week": F.when(year_exists, iso_week_start(year, week).isNull()).otherwise(~F.coalesce(week.between(1, 53), F.lit(False))),
        "total_quantity": _no_amount("total_quantity"),
        "total_price": _no_amount("total_price"),
        "destination": F.col("_known").isNull(),
        "customer_name": is_blank(F.col("customer_name")),
        "supply_source_name": is_blank(F.col("supply_source_name")),
    }
    cells = F.array(*[
        F.when(wrong, F.struct(F.lit(name).alias("column_name"), F.col(name).alias("cell"))) for name, wrong in unusable.items()
    ])
    return (
        typed.withColumn("iata_code", airport_code(F.col("destination"))).join(known, "iata_code", "left")
        .select("file_id", "file_name", F.explode(F.filter(cells, lambda c: c.isNotNull())).alias("_c"))
        .groupBy("file_id", "file_name", F.col("_c.column_name").alias("column_name"), F.col("_c.cell").alias("cell"))
        .agg(F.count(F.lit(1)).alias("lines"))
    )
