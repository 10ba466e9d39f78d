"""Incremental order-line ingestion that converges to the batch load.

Two streams feed two Parquet file sinks, each exactly-once through its
checkpoint and the sink's commit log:

* upload rows (one per workbook) go to `<sink>/uploads` unchanged;
* raw lines are normalized row by row (coercion, airport code and country
  via a broadcast of the airport table) and go to `<sink>/lines`. The shipment
  id, the widest column, follows from others and is added when reading.

Neither stream keeps state: which upload of a file name counts is decided
when reading, by `current_lines`, which semi-joins the stored lines to the
current valid uploads. So lines may arrive before their upload row (they stay
invisible until it arrives), a re-upload retracts the earlier copy without
rewriting any file, and lines of invalid uploads are only visible through
`quarantined_lines`. Stopping at any point and restarting from the
checkpoints neither loses nor duplicates a line.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cargobloom.sources.order_lines import normalize_lines, with_shipment_id
from cargobloom.sources.outputs import write_outputs
from cargobloom.sources.uploads import current_files, validate_upload_headers


@dataclass(frozen=True)
class StreamPaths:
    """Source folders, sink and checkpoint folder of one ingestion job."""

    lines_source: str
    uploads_source: str
    sink: str
    checkpoint: str
    lines_glob: str = "*.parquet"
    uploads_glob: str = "*.parquet"
    #: Names of the two streams below sink and checkpoint; under a new name a stream reads its source from the start.
    lines_name: str = "lines"
    uploads_name: str = "uploads"

    @property
    def lines_sink(self) -> str:
        return f"{self.sink.rstrip('/')}/{self.lines_name}"

    @property
    def uploads_sink(self) -> str:
        return f"{self.sink.rstrip('/')}/{self.uploads_name}"


def start_ingestion(
    spark: SparkSession,
    paths: StreamPaths,
    lines_schema: StructType,
    uploads_schema: StructType,
    airports: DataFrame,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Start both streams; with `available_now` they stop once the present files are processed."""
    def reader(schema: StructType, glob: str):
        r = spark.readStream.schema(schema).option("pathGlobFilter", glob)
        if max_files_per_trigger:
            r = r.option("maxFilesPerTrigger", max_files_per_trigger)
        return r

    uploads = reader(uploads_schema, paths.uploads_glob).parquet(paths.uploads_source)
    lines = normalize_lines(reader(lines_schema, paths.lines_glob).parquet(paths.lines_source), airports).drop("shipment_id")

    def sink(df: DataFrame, path: str, name: str) -> StreamingQuery:
        w = df.writeStream.format("parquet").option("compression", "zstd").option("checkpointLocation", f"{paths.checkpoint.rstrip('/')}/{name}")
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
        return w.start(path)

    return [sink(uploads, paths.uploads_sink, paths.uploads_name), sink(lines, paths.lines_sink, paths.lines_name)]


def run_until_caught_up(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception():
            raise q.exception()


def _stored(spark: SparkSession, paths: StreamPaths) -> tuple[DataFrame, DataFrame]:
    return with_shipment_id(spark.read.parquet(paths.lines_sink)), spark.read.parquet(paths.uploads_sink)


def current_lines(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Normalized lines of the current upload of every valid file, as ingested so far."""
    lines, uploads = _stored(spark, paths)
    return lines.join(current_files(uploads).select("file_id"), "file_id", "left_semi")


def quarantined_lines(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Ingested lines of invalid uploads, with the missing column names."""
    lines, uploads = _stored(spark, paths)
    bad = validate_upload_headers(uploads).where(~F.col("valid")).select("file_id", "missing_columns")
    return lines.join(bad, "file_id")


def write_current_snapshot(spark: SparkSession, paths: StreamPaths, root: str, scope: str = "current") -> DataFrame:
    """Write the current lines as a plain table partitioned by delivery_year, as one committed run.

    Readers of the snapshot (`cargobloom.sources.outputs.read_output`) see only
    the current upload of each file; earlier snapshots stay until a newer one
    is committed. Returns (output, rows).
    """
    return write_outputs(
        spark, {"order_lines": current_lines(spark, paths)}, root, scope, partition_by={"order_lines": ["delivery_year"]}
    )
