"""Normalization of raw workbook lines into the typed order-line table.

Steps: keep lines of current, valid uploads -> coerce year, week and
measures -> fill optional text -> airport code and country -> shipment id.
Everything is a column expression or an equi-join, so the work is one
scan-side stage per partition; the only exchanges are the (usually
broadcast) joins to the upload list and the airport table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from cargobloom.functions.airports import airport_code
from cargobloom.functions.cells import coerce_cells
from cargobloom.schema import (
    DEFAULT_FLAG,
    DERIVED_COLUMNS,
    LINE_AMOUNT,
    OPTIONAL_COLUMNS,
    REQUIRED_COLUMNS,
    UNKNOWN_COUNTRY,
)
from cargobloom.sources.uploads import current_files, validate_upload_headers

_NUMERIC = ("delivery_year", "delivery_week", "total_quantity", "total_price")


def coerce_order_values(order_lines: DataFrame) -> DataFrame:
    """Typed year, week, quantity and price next to the raw cells they came from."""
    raw = order_lines.select("file_id", *[F.col(c).alias(f"{c}_raw") for c in _NUMERIC])
    typed = coerce_cells(raw, [f"{c}_raw" for c in _NUMERIC[:2]], [f"{c}_raw" for c in _NUMERIC[2:]], "_typed")
    return typed.select(
        "file_id", *[f"{c}_raw" for c in _NUMERIC], *[F.col(f"{c}_raw_typed").alias(c) for c in _NUMERIC]
    )


def _with_missing(df: DataFrame, names) -> DataFrame:
    absent = [n for n in names if n not in df.columns]
    if absent:
        df = df.withColumns({n: F.lit(None).cast("string") for n in absent})
    return df


def shipment_id(customer: Column, year: Column, week: Column, origin: Column, iata: Column) -> Column:
    """customer|year-Wweek|origin→airport; week zero-padded to two digits; null parts print as nan."""
    def txt(c: Column) -> Column:
        return F.coalesce(c, F.lit("nan"))

    return F.concat(
        txt(customer), F.lit("|"),
        txt(year.cast("string")), F.lit("-W"),
        txt(F.when(week.isNotNull(), F.format_string("%02d", week))), F.lit("|"),
        txt(origin), F.lit("→"), txt(iata),
    )


def normalized_schema(raw: StructType) -> StructType:
    """Columns and types that `normalize_lines` gives for raw lines of this schema."""
    typed = {"file_id": LongType(), "delivery_year": IntegerType(), "delivery_week": IntegerType(), "total_quantity": LINE_AMOUNT, "total_price": LINE_AMOUNT}
    core = ("file_id", *REQUIRED_COLUMNS, *OPTIONAL_COLUMNS)
    extras = [f for f in raw if f.name not in (*core, *DERIVED_COLUMNS)]
    text = lambda names: [StructField(c, typed.get(c, StringType())) for c in names]
    return StructType([*text(core), *extras, *text(DERIVED_COLUMNS)])


def normalize_lines(raw_lines: DataFrame, airports: DataFrame) -> DataFrame:
    """Coerce, fill and enrich raw lines (no file selection).

    The airport lookup is a left equi-join on the unique airport code. The
    planner broadcasts the airport table when its measured size is under the
    broadcast threshold (a dimension table always is) and falls back to a
    shuffle join otherwise; no hint forces it.
    """
    raw = _with_missing(raw_lines, REQUIRED_COLUMNS + OPTIONAL_COLUMNS)
    core = {"file_id", *REQUIRED_COLUMNS, *OPTIONAL_COLUMNS, *DERIVED_COLUMNS}
    extras = [c for c in raw.columns if c not in core]
    typed = coerce_cells(raw, _NUMERIC[:2], _NUMERIC[2:], "_typed").select(
        F.col("file_id").cast("bigint").alias("file_id"),
        F.col("delivery_year_typed").alias("delivery_year"),
        F.col("delivery_week_typed").alias("delivery_week"),
        "customer_name",
        "supply_source_name",
        "destination",
        F.col("total_quantity_typed").alias("total_quantity"),
        F.col("total_price_typed").alias("total_price"),
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in OPTIONAL_COLUMNS],
        *extras,
        airport_code(F.col("destination")).alias("iata_code"),
    )
    dim = airports.select("iata_code", F.col("country").alias("_country"))
    return (
        typed.join(dim, "iata_code", "left")
        .withColumn("country", F.coalesce("_country", F.lit(UNKNOWN_COUNTRY)))
        .withColumn(
            "shipment_id",
            shipment_id(
                F.col("customer_name"), F.col("delivery_year"), F.col("delivery_week"),
                F.col("supply_source_name"), F.col("iata_code"),
            ),
        )
        .select(
            "file_id", *REQUIRED_COLUMNS, *OPTIONAL_COLUMNS, *extras,
            "iata_code", "country", "shipment_id",
        )
    )


def load_order_lines(order_lines: DataFrame, upload_files: DataFrame, airports: DataFrame) -> DataFrame:
    """The normalized order-line table: lines of the current upload of every valid file.

    Repeated lines are kept. The upload list is semi-joined, so the line
    table is never shuffled when the list fits a broadcast, and AQE switches to
    a sort-merge semi join (with skew splitting) when it does not.
    """
    kept = order_lines.join(current_files(upload_files).select("file_id"), "file_id", "left_semi")
    return normalize_lines(kept, airports)


def quarantined_lines(order_lines: DataFrame, upload_files: DataFrame) -> DataFrame:
    """Raw lines of uploads with a missing required column, with the names that are missing."""
    bad = (
        validate_upload_headers(upload_files)
        .where(~F.col("valid"))
        .select("file_id", "missing_columns")
    )
    return order_lines.join(bad, "file_id")


def airport_country(order_lines: DataFrame, airports: DataFrame, country_flags: DataFrame) -> DataFrame:
    """Airport code, country and flag of every distinct destination (null is one value)."""
    dests = order_lines.select("destination").distinct()
    coded = dests.withColumn("iata_code", airport_code(F.col("destination")))
    dim = airports.select("iata_code", F.col("country").alias("_country"))
    flags = country_flags.select(F.col("country").alias("_fc"), F.col("flag").alias("_flag"))
    with_country = coded.join(dim, "iata_code", "left").withColumn(
        "country", F.coalesce("_country", F.lit(UNKNOWN_COUNTRY))
    )
    return with_country.join(flags, F.col("country") == F.col("_fc"), "left").select(
        "destination", "iata_code", "country", F.coalesce("_flag", F.lit(DEFAULT_FLAG)).alias("flag")
    )


def write_order_lines(lines: DataFrame, path: str) -> None:
    """Write the normalized table to a new folder as Parquet partitioned by delivery_year.

    Each task sorts its own rows by year and writes one file per year it
    holds, so no shuffle funnels a whole year into one task. The folder must
    not exist yet; to replace a table, write a new folder and switch readers
    to it (see `cargobloom.sources.outputs`).
    """
    lines.sortWithinPartitions("delivery_year").write.mode("errorifexists").partitionBy(
        "delivery_year"
    ).parquet(path)


class MissingColumnsError(ValueError):
    """Raised when an order-line snapshot lacks required columns; names all of them."""


def conform_schema(raw: DataFrame) -> DataFrame:
    """Strip white space from column names, check the required columns and add absent optional ones.

    Raises MissingColumnsError naming every missing required column, in the
    standard order. Absent optional columns are added as null (normalization
    reads them as the empty string). Other columns pass through.
    """
    renamed = raw.toDF(*[c.strip() for c in raw.columns])
    missing = [c for c in REQUIRED_COLUMNS if c not in renamed.columns]
    if missing:
        raise MissingColumnsError(f"missing required columns: {', '.join(missing)}")
    return _with_missing(renamed, OPTIONAL_COLUMNS)


def read_order_line_snapshot(spark, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a folder of order-line files (parquet, csv with a header row, or json) as text cells.

    Every column is read as a string so that coercion sees the cells as typed.
    A snapshot without file ids is treated as one upload (file_id 0).
    """
    reader = spark.read
    if fmt == "csv":
        raw = reader.option("header", "true").option("inferSchema", "false").csv(path)
    elif fmt == "json":
        raw = reader.option("primitivesAsString", "true").json(path)
    else:
        raw = reader.parquet(path)
    raw = conform_schema(raw)
    cols = [F.col(c).cast("string").alias(c) if c != "file_id" else F.col(c) for c in raw.columns]
    out = raw.select(*cols)
    if "file_id" not in out.columns:
        out = out.withColumn("file_id", F.lit(0).cast("bigint"))
    return out


def load_order_line_snapshot(spark, path: str, airports: DataFrame, fmt: str = "parquet") -> DataFrame:
    """Read and normalize one snapshot folder whose files all count (no upload log)."""
    return normalize_lines(read_order_line_snapshot(spark, path, fmt), airports)


def with_flag(lines: DataFrame, country_flags: DataFrame) -> DataFrame:
    """Adds each line's country flag; countries without one get the default glyph."""
    flags = country_flags.select(F.col("country").alias("_fc"), F.col("flag").alias("_flag"))
    return lines.join(flags, F.col("country") == F.col("_fc"), "left").select(
        *lines.columns, F.coalesce("_flag", F.lit(DEFAULT_FLAG)).alias("flag")
    )


def with_shipment_id(lines: DataFrame) -> DataFrame:
    """Adds `shipment_id` from customer, ISO year and week, origin and airport code."""
    return lines.withColumn("shipment_id", shipment_id(
        F.col("customer_name"), F.col("delivery_year"), F.col("delivery_week"),
        F.col("supply_source_name"), F.col("iata_code"),
    ))


def enrich_country(lines: DataFrame, airports: DataFrame, country_flags: DataFrame | None = None) -> DataFrame:
    """Adds `country` from the airport code ("Unknown" when the code is not in the table) and,
    with a flag table, `flag`."""
    dim = airports.select("iata_code", F.col("country").alias("_country"))
    out = lines.join(dim, "iata_code", "left").withColumn(
        "country", F.coalesce("_country", F.lit(UNKNOWN_COUNTRY))
    ).drop("_country")
    return with_flag(out, country_flags) if country_flags is not None else out
