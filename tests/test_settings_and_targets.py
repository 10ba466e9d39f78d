"""Reports with chosen settings, saved targets that later reports use, and several requests at once."""

import argparse
import datetime as dt
from dataclasses import replace

import pytest

from cargobloom import __main__ as command_line
from cargobloom.plans import jobs
from cargobloom.plans.settings import STANDARD
from cargobloom.sources.outputs import read_output
from tests import builders


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A made-up data folder: three markets over three years, one preset and one earlier save."""
    path = str(tmp_path_factory.mktemp("plan"))
    line = lambda country, year, price, **cells: builders.line(dest=country, year=year, price=price, **cells)
    rows = [line("AAA", 2025, 100), line("AAA", 2026, 80, week=45), line("AAA", 2027, 70), line("BBB", 2026, 50), line("BBB", 2027, 60),
            line("CCC", 2025, 10, customer="Bloom"), line("NLX", 2026, 999)]
    tables = {
        "order_lines": builders.raw_lines(spark, rows), "upload_files": builders.uploads(spark), "airports": builders.airports(spark),
        "target_presets": spark.createDataFrame([(2026, "Aland", 5.0), (2027, "Bland", 50.0)], "year int, country string, target_pct double"),
        "target_saves": spark.createDataFrame(
            [(7, dt.datetime(2026, 1, 1), "x", 2026, '{"Bland": 30}')], "save_id long, saved_at timestamp, saved_by string, year int, targets string"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{path}/{name}.parquet")
    return path


def test_saved_targets_stay_and_reports_use_them(spark, folder):
    planned = ((2026, (("Aland", 0.0),)), (2027, (("Aland", 25.0), ("Nowhere", 1.0))))
    expected = {
        # 2026: week 40 of 52 would do for a target met in full. Aland's stored 0 beats its preset; the save of Bland is replaced.
        (2026, "Aland"): (0.0, "stored", 80, 100, 1, 100.0, 20.0, 80.0, True), (2026, "Cland"): (0.0, "none", 0, 10, 0, 10.0, 10.0, 0.0, False),
        (2027, "Aland"): (25.0, "stored", 70, 80, 1, 100.0, 30.0, 70.0, False), (2027, "Bland"): (50.0, "preset", 60, 50, 1, 75.0, 15.0, 80.0, True),
    }
    for _ in range(2):
        got = {(r.year, r.country): tuple(r)[2:] for r in jobs.plan_targets(spark, folder, planned=planned).collect()}
        assert got == expected
    stored = replace(STANDARD, target_store="plan")
    assert {(r.year, r.country) for r in jobs.load_targets(spark, folder, stored).collect()} == {(2026, "Aland"), (2027, "Aland"), (2027, "Nowhere")}
    assert [(r.country, r.target_pct) for r in jobs.load_targets(spark, folder).collect()] == [("Bland", 30.0)]
    with pytest.raises(ValueError, match="Peru"):
        jobs.save_targets(spark, folder, stored, 2026, (("Peru", 501.0),))
    assert {r.target_pct for r in jobs.resolve_targets(spark, folder, stored).collect()} == {0.0}


def test_requests_have_outputs_of_their_own(spark, small_folder):
    requests = {"weeks": replace(STANDARD, commercial_week=9), "crops": replace(STANDARD, ytd=False, crops=("Rose",), trend_show="all", trend_sort="fob")}
    found = jobs.requested_reports(spark, small_folder, requests).collect()
    assert len(found) == 2 * 23
    root = jobs._root(spark, "requests")
    for name, s in requests.items():
        fob = jobs.yoy_kpis(spark, small_folder, s).first().fob_cur
        assert {r.scope_fob for r in found if r.request == name} == {fob}
        for output in ("country_status", "target_summary", "product_trend", "product_trend_view", "weekly_trend"):
            written, alone = read_output(spark, root, output, f"request={name}"), getattr(jobs, output)(spark, small_folder, s)
            assert _rows(written) == _rows(alone), (name, output)
            assert [r.rows for r in found if (r.request, r.output) == (name, output)] == [alone.count()]
    before = read_output(spark, root, "yoy_kpis", "request=crops").inputFiles()
    jobs.requested_reports(spark, small_folder, {"weeks": STANDARD})
    assert read_output(spark, root, "yoy_kpis", "request=crops").inputFiles() == before
    assert _rows(read_output(spark, root, "weekly_trend", "request=weeks")) == _rows(jobs.weekly_trend(spark, small_folder))


def test_command_line_reads_every_setting():
    parser = argparse.ArgumentParser()
    command_line._add_settings(parser)
    assert command_line.read_settings(parser.parse_args([])) == STANDARD
    args = parser.parse_args(["--commercial-years", "2025", "2026", "--no-ytd", "--countries", "United States", "--excluded", "--alert-week", "9"])
    assert command_line.read_settings(args) == replace(
        STANDARD, commercial_years=(2025, 2026), ytd=False, countries=("United States",), excluded=(), alert_week=9)
