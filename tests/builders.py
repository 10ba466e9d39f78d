"""Small invented order lines for hand-worked cases (all names and values are made up)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cargobloom.schema import OPTIONAL_COLUMNS, REQUIRED_COLUMNS
from cargobloom.sources.order_lines import load_order_lines

RAW_COLUMNS = ("file_id",) + REQUIRED_COLUMNS + OPTIONAL_COLUMNS + ("awb_number", "notes")

AIRPORTS = [("AAA", "Aland", "A city"), ("BBB", "Bland", "B city"), ("CCC", "Cland", "C city"),
            ("NLX", "Netherlands", "N city")]


def raw_lines(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Raw text lines; unspecified cells are null, file_id defaults to 1."""
    data = []
    for r in rows:
        r = {"file_id": 1, **{k: (None if v is None else str(v)) for k, v in r.items() if k != "file_id"},
             "file_id": r.get("file_id", 1)}
        data.append(tuple(r.get(c) for c in RAW_COLUMNS))
    schema = ", ".join(["file_id bigint"] + [f"{c} string" for c in RAW_COLUMNS[1:]])
    return spark.createDataFrame(data, schema)


def uploads(spark: SparkSession, files: list[tuple[int, str, dt.datetime, list[str]]] | None = None) -> DataFrame:
    files = files or [(1, "book.xlsx", dt.datetime(2026, 1, 1), list(REQUIRED_COLUMNS))]
    return spark.createDataFrame(
        [(i, n, t, "tester", "Sheet1", h) for i, n, t, h in files],
        "file_id bigint, file_name string, uploaded_at timestamp, uploaded_by string, sheet_name string, "
        "header array<string>",
    )


def airports(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(AIRPORTS, "iata_code string, country string, city string")


def lines(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Normalized lines of invented raw rows (one valid upload, file_id 1)."""
    return load_order_lines(raw_lines(spark, rows), uploads(spark), airports(spark))


def line(customer="Acme", year=2026, week=20, origin="Farm", dest="AAA", price=100, qty=1, crop="Rose", **kw):
    return {"customer_name": customer, "delivery_year": year, "delivery_week": week, "supply_source_name": origin,
            "destination": dest, "total_price": price, "total_quantity": qty, "crop_name": crop, **kw}
