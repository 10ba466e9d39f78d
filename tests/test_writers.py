"""Written reports, extracts and target saves."""

import tempfile

import pytest
from pyspark.sql import functions as F

from cargobloom.operators.scope import Scope
from cargobloom.plans import jobs, reports
from cargobloom.sources import targets as store
from cargobloom.sources.outputs import read_output, write_outputs


def test_rerun_replaces_outputs_of_the_same_scope_only(spark):
    root = tempfile.mkdtemp(prefix="outputs-")
    a = spark.createDataFrame([(1,), (2,)], "x int")
    b = spark.createDataFrame([(3,)], "x int")
    write_outputs(spark, {"t": a}, root, "s1")
    write_outputs(spark, {"t": a}, root, "s2")
    counts = write_outputs(spark, {"t": b}, root, "s1").collect()
    assert [(r.output, r.rows) for r in counts] == [("t", 1)]
    assert sorted(r.x for r in read_output(spark, root, "t", "s1").collect()) == [3]
    assert sorted(r.x for r in read_output(spark, root, "t", "s2").collect()) == [1, 2]


def test_commercial_report_writes_every_output(spark, small_folder):
    out = {r.output: r.rows for r in jobs.commercial_report(spark, small_folder).collect()}
    assert len(out) == 22
    assert out["country_status"] == jobs.country_status(spark, small_folder).count()
    assert out["product_trend"] == jobs.product_trend(spark, small_folder).count()


def test_logistics_report_writes_every_output(spark, small_folder):
    out = {r.output: r.rows for r in jobs.logistics_report(spark, small_folder).collect()}
    assert len(out) == 21
    assert out["horizon_weekly_breakdown"] == 5
    assert sum(out[f"lines_w{d}"] for d in ("-1", "0", "+1", "+2", "+3")) == \
        jobs.horizon_lines(spark, small_folder).count()


def test_extracts_read_back_equal_sources(spark, small_folder):
    got = {r.extract: (r.rows, r.fob) for r in jobs.export_extracts(spark, small_folder).collect()}
    fut = jobs.future_lines(spark, small_folder)
    assert got["future"][0] == fut.count()
    assert got["future"][1] == fut.agg(F.sum("total_price")).first()[0]
    assert got["trend"][0] == jobs.product_trend(spark, small_folder).count()


def test_save_targets_replaces_one_year_and_keeps_zeros(spark, small_folder):
    before = {(r.year, r.country): r.target_pct for r in jobs.load_targets(spark, small_folder).collect()}
    after = {(r.year, r.country): r.target_pct for r in jobs.save_targets(spark, small_folder).collect()}
    year, pairs = jobs.SAVED_TARGETS
    assert {k: v for k, v in after.items() if k[0] == year} == {(year, c): p for c, p in pairs}
    assert {k: v for k, v in after.items() if k[0] != year} == {k: v for k, v in before.items() if k[0] != year}


def test_invalid_target_set_writes_nothing(spark, small_folder):
    log = tempfile.mkdtemp(prefix="targets-") + "/log"
    jobs.Tables(spark, small_folder).target_saves.write.parquet(log)
    n = spark.read.parquet(log).count()
    with pytest.raises(ValueError, match="Peru"):
        store.save_targets(spark, log, 2027, [("Mexico", 10.0), ("Peru", 501.0)])
    with pytest.raises(ValueError, match="Mexico"):
        store.save_targets(spark, log, 2027, [("Mexico", 10.0), ("Mexico", 5.0)])
    assert spark.read.parquet(log).count() == n


def test_scope_key_is_stable():
    s = Scope(years=(2024, 2025, 2026), week=40, customers=("b", "a"))
    assert reports.commercial_scope_key(s) == reports.commercial_scope_key(
        Scope(years=(2026, 2025, 2024), week=40, customers=("a", "b")))


def test_ingest_job_writes_lines_by_year(spark, small_folder):
    from cargobloom.plans.ingest import ingest_uploads, ingested_lines

    root = tempfile.mkdtemp(prefix="ingest-")
    out = {r.output: r.rows for r in ingest_uploads(spark, small_folder, root).collect()}
    expected = jobs.load_order_lines(spark, small_folder)
    assert out["order_lines"] == expected.count()
    back = ingested_lines(spark, root)
    assert back.select(*expected.columns).exceptAll(expected).count() == 0
    assert all("/delivery_year=" in f for f in back.inputFiles())
    plan = back.where("delivery_year = 2026")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(delivery_year" in plan and "(delivery_year" in plan
    assert out["profile"] == jobs.dataset_profile(spark, small_folder).count()


def test_commercial_grain_gives_the_same_reports_as_lines(spark, odd_folder):
    lines = jobs.lines(spark, odd_folder)
    tg = jobs.resolve_targets(spark, odd_folder)
    scope = jobs.S.scope()
    reduced = reports.commercial_reports(reports.commercial_grain(lines), tg, scope)
    direct = reports.commercial_reports(lines, tg, scope)

    def rows(df):
        return sorted(tuple(str(v) for v in r) for r in df.collect())

    for name in reduced:
        assert reduced[name].columns == direct[name].columns, name
        assert rows(reduced[name]) == rows(direct[name]), name


def test_write_order_lines_never_replaces_a_folder(spark, small_folder):
    from cargobloom.sources.order_lines import write_order_lines

    path = tempfile.mkdtemp(prefix="lines-") + "/table"
    lines = jobs.load_order_lines(spark, small_folder)
    write_order_lines(lines, path)
    assert spark.read.parquet(path).count() == lines.count()
    with pytest.raises(Exception):
        write_order_lines(lines, path)
    assert spark.read.parquet(path).count() == lines.count()


def test_output_names_map_to_safe_folders(spark):
    root = tempfile.mkdtemp(prefix="names-")
    df = spark.createDataFrame([(1,)], "x int")
    write_outputs(spark, {"drilldown_w+1": df, "drilldown_w-1": df}, root, "asof=2026-W52")
    assert read_output(spark, root, "drilldown_w+1", "asof=2026-W52").count() == 1
    import os
    assert sorted(os.listdir(root)) == ["_runs", "drilldown_w-1", "drilldown_wp1"]


def test_csv_outputs_including_empty_ones(spark):
    root = tempfile.mkdtemp(prefix="csv-")
    full = spark.createDataFrame([(1, "a"), (2, "b")], "x int, y string")
    empty = full.where("x > 5")
    got = {r.output: r.rows for r in write_outputs(spark, {"full": full, "empty": empty}, root, "s", fmt="csv")
           .collect()}
    assert got == {"full": 2, "empty": 0}
    assert sorted(r.y for r in read_output(spark, root, "full", "s", fmt="csv").collect()) == ["a", "b"]


def test_logistics_grain_gives_the_same_views_as_lines(spark, odd_folder):
    from cargobloom.operators import logistics as lg

    lines = jobs.lines(spark, odd_folder)
    y, w = jobs.S.logistics_year, jobs.S.logistics_week
    out = reports.logistics_reports(lines, y, w)
    horizon, history, future = lg.horizon_lines(lines, y, w), lg.history_lines(lines, y, w), lg.future_lines(lines, y, w)
    direct = {
        "horizon_kpis": lg.horizon_kpis(horizon),
        "horizon_weekly_breakdown": lg.horizon_weekly_breakdown(horizon, y, w),
        "destination_breakdown": lg.destination_breakdown(horizon),
        "drilldown_w+1": lg.destination_drilldown(horizon.where("week_offset = 1")),
        "history_kpis": lg.history_kpis(history),
        f"history_{y - 1}": lg.history_drilldown(history.where(f"delivery_year = {y - 1}")),
        "future_kpis": lg.future_kpis(future),
        "future_drilldown": lg.future_drilldown(future),
    }

    def rows(df):
        return sorted(tuple(str(v) for v in r) for r in df.collect())

    for name, df in direct.items():
        assert out[name].columns == df.columns, name
        assert rows(out[name]) == rows(df), name
