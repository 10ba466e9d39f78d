"""Streaming ingestion: stops and restarts converge to the batch load, nothing lost or doubled."""

import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from cargobloom.plans import jobs
from cargobloom.sources.order_lines import load_order_lines
from cargobloom.sources.outputs import read_output
from cargobloom.sources.tables import Tables
from cargobloom.streaming.order_lines import (
    StreamPaths, current_lines, quarantined_lines, run_until_caught_up, start_ingestion, write_current_snapshot,
)


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_restarts_converge_to_batch_load(spark, odd_folder):
    lines = pq.read_table(os.path.join(odd_folder, "order_lines.parquet"))
    uploads = pq.read_table(os.path.join(odd_folder, "upload_files.parquet")).sort_by("uploaded_at")
    work = tempfile.mkdtemp(prefix="stream-test-")
    src_l, src_u = os.path.join(work, "lines"), os.path.join(work, "uploads")
    os.makedirs(src_l)
    os.makedirs(src_u)
    paths = StreamPaths(src_l, src_u, os.path.join(work, "sink"), os.path.join(work, "ck"))
    t = Tables(spark, odd_folder)

    # Three arrivals; lines of a file come one step before their upload row.
    n = lines.num_rows
    cuts = [0, n // 3, 2 * n // 3, n]
    u = uploads.num_rows
    ucuts = [0, 0, u // 2, u]
    for step in range(3):
        pq.write_table(lines.slice(cuts[step], cuts[step + 1] - cuts[step]), os.path.join(src_l, f"l{step}.parquet"))
        part = uploads.slice(ucuts[step], ucuts[step + 1] - ucuts[step])
        if part.num_rows:
            pq.write_table(part, os.path.join(src_u, f"u{step}.parquet"))
        if step == 0:
            pq.write_table(uploads.slice(0, 0), os.path.join(src_u, "empty.parquet"))
        run_until_caught_up(start_ingestion(spark, paths, t.order_lines.schema, t.upload_files.schema, t.airports))

    # Running again with no new files changes nothing.
    run_until_caught_up(start_ingestion(spark, paths, t.order_lines.schema, t.upload_files.schema, t.airports))

    expected = load_order_lines(t.order_lines, t.upload_files, t.airports)
    got = current_lines(spark, paths)
    assert got.count() == expected.count()
    assert _rows(got.select(*expected.columns)) == _rows(expected)

    snap_root = os.path.join(work, "snapshots")
    assert write_current_snapshot(spark, paths, snap_root).first().rows == expected.count()
    snapshot = read_output(spark, snap_root, "order_lines", "current")
    assert _rows(snapshot.select(*expected.columns)) == _rows(expected)

    invalid = quarantined_lines(spark, paths)
    assert invalid.where(F.col("missing_columns") == "").count() == 0


def test_job_reads_folder_tables_and_resumes(spark, odd_folder, tmp_path):
    for name in ("order_lines", "upload_files", "airports"):
        spark.read.parquet(f"{odd_folder}/{name}.parquet").repartition(2).write.parquet(str(tmp_path / f"{name}.parquet"))
    t = Tables(spark, str(tmp_path))
    expected = load_order_lines(t.order_lines, t.upload_files, t.airports)
    first = jobs.stream_order_lines(spark, str(tmp_path))
    assert _rows(first.select(*expected.columns)) == _rows(expected)
    # A call without new files reads nothing; one more part file adds its lines.
    again = jobs.stream_order_lines(spark, str(tmp_path))
    assert sorted(again.inputFiles()) == sorted(first.inputFiles())
    t.order_lines.limit(5).write.mode("append").parquet(str(tmp_path / "order_lines.parquet"))
    more = jobs.stream_order_lines(spark, str(tmp_path))
    assert set(first.inputFiles()) < set(more.inputFiles())
    assert _rows(more.select(*expected.columns)) == _rows(load_order_lines(Tables(spark, str(tmp_path)).order_lines, t.upload_files, t.airports))


def test_sink_leaves_out_the_shipment_id(spark, small_folder):
    t, work = Tables(spark, small_folder), tempfile.mkdtemp(prefix="stream-test-")
    paths = StreamPaths(small_folder, small_folder, f"{work}/sink", f"{work}/ck", "order_lines.parquet", "upload_files.parquet")
    run_until_caught_up(start_ingestion(spark, paths, t.order_lines.schema, t.upload_files.schema, t.airports))
    assert "shipment_id" not in spark.read.parquet(paths.lines_sink).columns
    assert current_lines(spark, paths).where("shipment_id is null").isEmpty()
