"""Uploaded workbooks: header checks, which upload of a file name is current, and profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargobloom.functions.text import strip_ws
from cargobloom.schema import OPTIONAL_COLUMNS, REQUIRED_COLUMNS


def _stripped_header(header: Column) -> Column:
    return F.transform(header, lambda cell: strip_ws(cell))


def _not_in(names: tuple[str, ...], cells: Column) -> Column:
    """Names of `names` (in that order) absent from the array `cells`."""
    wanted = F.array(*[F.lit(n) for n in names])
    return F.filter(wanted, lambda n: ~F.array_contains(cells, n))


def validate_upload_headers(upload_files: DataFrame) -> DataFrame:
    """Check each workbook header for the seven required columns.

    Cells are stripped and compared case-sensitively. A file is valid exactly
    when no required column is missing; absent optional columns are reported
    but never invalidate a file; extra columns are counted. The stripped
    header is its own projection so it is computed once per file.
    """
    known = F.array(*[F.lit(n) for n in REQUIRED_COLUMNS + OPTIONAL_COLUMNS])
    cells = upload_files.select(
        "file_id", "file_name", _stripped_header(F.col("header")).alias("_cells")
    )
    checked = cells.select(
        "file_id", "file_name",
        _not_in(REQUIRED_COLUMNS, F.col("_cells")).alias("_missing"),
        _not_in(OPTIONAL_COLUMNS, F.col("_cells")).alias("_absent"),
        F.array_except(F.filter("_cells", lambda c: c.isNotNull()), known).alias("_extra"),
    )
    return checked.select(
        "file_id",
        "file_name",
        (F.size("_missing") == 0).alias("valid"),
        F.array_join("_missing", ", ").alias("missing_columns"),
        F.array_join("_absent", ", ").alias("absent_optional"),
        F.size("_extra").cast("int").alias("extra_columns"),
    )


def current_files(upload_files: DataFrame) -> DataFrame:
    """file_id of the upload that counts for each file name.

    Among valid uploads of one file name the latest `uploaded_at` wins (ties:
    larger file_id); it replaces its earlier copies. Invalid uploads never
    replace anything. One aggregation, no window, so it scales with the
    number of uploads.
    """
    checked = validate_upload_headers(upload_files).where("valid").select("file_id", "file_name")
    stamped = checked.join(upload_files.select("file_id", "uploaded_at"), "file_id")
    return stamped.groupBy("file_name").agg(
        F.max(F.struct("uploaded_at", "file_id"))["file_id"].alias("file_id")
    )


def upload_periods(upload_files: DataFrame) -> DataFrame:
    """When each valid upload counted: file_id, uploaded_at and replaced_at.

    replaced_at is the time of the next valid upload of the same file name, null while the upload is current. At a time t the
    lines of an upload count if uploaded_at <= t and it wasn't replaced by then; of several uploads of one instant
    only the one with the largest file_id ever does.
    """
    valid = validate_upload_headers(upload_files).where("valid").select("file_id", "file_name")
    order = Window.partitionBy("file_name").orderBy("uploaded_at", "file_id")
    return valid.join(upload_files.select("file_id", "uploaded_at"), "file_id").select(
        "file_id", "uploaded_at", F.lead("uploaded_at").over(order).alias("replaced_at")
    )


def dataset_profile(order_lines: DataFrame, upload_files: DataFrame) -> DataFrame:
    """One row per upload: name, line count, upload time and status.

    status is "invalid" when a required column is missing, "replaced" when a
    later valid upload of the same name exists, else "current".
    """
    counts = order_lines.groupBy("file_id").agg(F.count(F.lit(1)).alias("records"))
    checks = validate_upload_headers(upload_files).select("file_id", "valid")
    winners = current_files(upload_files).select("file_id", F.lit(True).alias("is_current"))
    return (
        upload_files.select("file_id", "file_name", "uploaded_at")
        .join(checks, "file_id", "left")
        .join(winners, "file_id", "left")
        .join(counts, "file_id", "left")
        .select(
            "file_id",
            F.col("file_name").alias("source_file"),
            F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
            F.col("uploaded_at").cast("timestamp").alias("loaded_at"),
            F.when(~F.col("valid"), "invalid")
            .when(F.col("is_current"), "current")
            .otherwise("replaced")
            .alias("status"),
        )
    )
