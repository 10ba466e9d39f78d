"""The stored order lines follow their raw tables, and each load normalizes only what is new."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cargobloom.plans import jobs, warehouse
from cargobloom.schema import REQUIRED_COLUMNS
from cargobloom.sources.order_lines import load_order_lines
from cargobloom.sources.tables import Tables
from tests import builders

HEADER = list(REQUIRED_COLUMNS)


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def _write(spark, folder, lines=None, uploads=None, mode="overwrite"):
    """Write tables of a made-up data folder; each name given becomes a Parquet folder."""
    if lines is not None:
        builders.raw_lines(spark, lines).coalesce(1).write.mode(mode).parquet(f"{folder}/order_lines.parquet")
    if uploads is not None:
        builders.uploads(spark, uploads).coalesce(1).write.mode("overwrite").parquet(f"{folder}/upload_files.parquet")
    if not os.path.exists(f"{folder}/airports.parquet"):
        builders.airports(spark).write.parquet(f"{folder}/airports.parquet")


def _check(spark, folder, batch=jobs.load_order_lines):
    t = Tables(spark, folder)
    expected = load_order_lines(t.order_lines, t.upload_files, t.airports)
    assert _rows(batch(spark, folder).select(*expected.columns)) == _rows(expected)


def _last_load(spark, folder):
    """file_ids whose lines the last load wrote, and its number."""
    store = warehouse.load_new_lines(spark, folder)
    last = store.log().agg(F.max(F.struct("load", "run")).alias("last")).first().last
    written = spark.read.schema(store.schema).parquet(f"{store.root}/lines/run={last.run}")
    return {r.file_id for r in written.select("file_id").distinct().collect()}, last.load


def test_loads_only_what_is_new(spark, tmp_path):
    folder, day = str(tmp_path), lambda n: dt.datetime(2026, 1, n)
    line = lambda file_id, **cells: {"file_id": file_id, **builders.line(**cells)}
    uploads = [(1, "a.xlsx", day(1), HEADER), (2, "b.xlsx", day(2), HEADER), (3, "c.xlsx", day(3), HEADER[1:])]
    _write(spark, folder, [line(1), line(1), line(2, week="wk5"), line(3)], uploads)
    _check(spark, folder)
    assert _last_load(spark, folder) == ({1, 2}, 1)
    store = warehouse.load_new_lines(spark, folder)
    assert [(r.file_id, r.missing_columns) for r in store.quarantine().collect()] == [(3, "delivery_year")]

    # A file is added: more lines of one upload, and a new upload that replaces another.
    _write(spark, folder, [line(2, year="2025"), line(4, price="7")], uploads + [(4, "a.xlsx", day(4), HEADER)], mode="append")
    _check(spark, folder)
    assert _last_load(spark, folder) == ({2, 4}, 2)

    # The table is written again with the same lines, with one more upload, and with one upload changed and one gone.
    rows = [line(1), line(1), line(2, week="wk5"), line(3), line(2, year="2025"), line(4, price="7")]
    _write(spark, folder, rows)
    _check(spark, folder)
    assert _last_load(spark, folder) == (set(), 3)
    _write(spark, folder, rows + [line(5)], uploads + [(5, "e.xlsx", day(5), HEADER)])
    _check(spark, folder)
    assert _last_load(spark, folder) == ({5}, 4)
    _write(spark, folder, [line(1), line(2, week="6"), line(3), line(5)])
    _check(spark, folder)
    assert _last_load(spark, folder) == ({1, 2}, 5)

    # A header turns out well: the quarantined lines count from then on. Another turns out bad.
    _write(spark, folder, uploads=[(1, "a.xlsx", day(1), HEADER[1:]), (2, "b.xlsx", day(2), HEADER), (3, "c.xlsx", day(3), HEADER)])
    _check(spark, folder)
    assert _last_load(spark, folder) == ({3}, 6)
    assert [r.file_id for r in warehouse.load_new_lines(spark, folder).quarantine().collect()] == [1]
    _write(spark, folder, [])
    _check(spark, folder)


def test_a_load_that_stops_early_leaves_the_lines_as_they_were(spark, tmp_path, monkeypatch):
    folder = str(tmp_path)
    _write(spark, folder, [{"file_id": 1, **builders.line()}], [(1, "a.xlsx", dt.datetime(2026, 1, 1), HEADER)])
    before = _rows(jobs.load_order_lines(spark, folder))
    _write(spark, folder, [{"file_id": 1, **builders.line(price="5")}], mode="append")
    with monkeypatch.context() as broken:
        broken.setattr(warehouse.ol, "quarantined_lines", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            jobs.load_order_lines(spark, folder)
    store = warehouse._store(spark, folder)
    assert _rows(store.lines(store.live().select("run", "file_id"))) == before
    _check(spark, folder)


def test_stream_follows_added_rewritten_and_overwritten_files(spark, tmp_path):
    folder, line = str(tmp_path), {"file_id": 1, **builders.line()}
    _write(spark, folder, [line, line], [(1, "a.xlsx", dt.datetime(2026, 1, 1), HEADER)])
    _check(spark, folder, jobs.stream_order_lines)
    _write(spark, folder, [line], mode="append")
    _check(spark, folder, jobs.stream_order_lines)
    _write(spark, folder, [line, line])
    _check(spark, folder, jobs.stream_order_lines)
    # The same file name with other content.
    table = f"{folder}/order_lines.parquet"
    part = next(f for f in os.listdir(table) if f.endswith(".parquet"))
    cells = builders.raw_lines(spark, [{"file_id": 1, **builders.line(price="9", customer="Bloom")}]).toArrow()
    os.remove(f"{table}/.{part}.crc")
    pq.write_table(cells, f"{table}/{part}")
    _check(spark, folder, jobs.stream_order_lines)
    _check(spark, folder)


def test_lines_are_stored_without_a_shuffle_or_their_shipment_id(spark, tmp_path):
    folder = str(tmp_path)
    _write(spark, folder, [{"file_id": 1, **builders.line(year=str(2015 + i % 12))} for i in range(40)], [(1, "a.xlsx", dt.datetime(2026, 1, 1), HEADER)])
    _check(spark, folder)
    store = warehouse.load_new_lines(spark, folder)
    assert "shipment_id" not in spark.read.parquet(f"{store.root}/lines").columns

    spark.sparkContext.setJobGroup("store-lines", "lines by year")
    warehouse._write_by_year(jobs.lines(spark, folder).repartition(1).drop("shipment_id").localCheckpoint(), f"{folder}/years")
    jobs_run = spark.sparkContext.statusTracker()
    last = max(jobs_run.getJobIdsForGroup("store-lines"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(jobs_run.getJobInfo(last).stageIds) == 1
    assert spark.read.parquet(f"{folder}/years").groupBy("delivery_year").count().count() == 12


def test_year_to_date_lines_have_their_shipment_id(spark, tmp_path):
    folder = str(tmp_path)
    _write(spark, folder, [{"file_id": 1, **builders.line(year="2026", week="5")}], [(1, "a.xlsx", dt.datetime(2026, 1, 1), HEADER)])
    row = jobs.ytd_lines(spark, folder).first()
    assert row.shipment_id == f"{row.customer_name}|2026-W05|{row.supply_source_name}→{row.iata_code}"
    plan = jobs.ytd_lines(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "shipment_id" not in next(p for p in plan.split("\n") if "Scan parquet" in p and "delivery_year" in p)
