"""Batch ingestion job: normalize every upload of a data folder and write the results.

Writes, as one committed run (see `cargobloom.sources.outputs`):
`order_lines` (normalized, partitioned by delivery_year), `quarantine` (raw
lines of uploads missing a required column, with the missing names) and
`profile` (one row per upload with its status).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cargobloom.sources import order_lines as ol
from cargobloom.sources.outputs import read_output, write_outputs
from cargobloom.sources.tables import Tables
from cargobloom.sources.uploads import dataset_profile

SNAPSHOT_SCOPE = "latest"


def ingest_uploads(spark: SparkSession, folder: str, root: str, scope: str = SNAPSHOT_SCOPE) -> DataFrame:
    """Normalize and write the folder's uploads; returns (output, rows)."""
    t = Tables(spark, folder)
    outputs = {
        "order_lines": ol.load_order_lines(t.order_lines, t.upload_files, t.airports),
        "quarantine": ol.quarantined_lines(t.order_lines, t.upload_files),
        "profile": dataset_profile(t.order_lines, t.upload_files),
    }
    return write_outputs(spark, outputs, root, scope, partition_by={"order_lines": ["delivery_year"]})


def ingested_lines(spark: SparkSession, root: str, scope: str = SNAPSHOT_SCOPE) -> DataFrame:
    """The normalized lines of the last committed ingestion."""
    return read_output(spark, root, "order_lines", scope)
