"""The history of written report runs: commits in order, what is current, and runs that stopped."""

import re

import pytest
from pyspark.sql import functions as F

from cargobloom.operators import shipments
from cargobloom.plans import jobs, reports
from cargobloom.sources import outputs
from cargobloom.operators.scope import Scope


def test_runs_are_listed_in_commit_order(spark, tmp_path):
    roots = {"sales": f"{tmp_path}/sales", "stock": f"{tmp_path}/stock", "never": f"{tmp_path}/never"}
    assert outputs.committed_runs(spark, roots).isEmpty()
    write = lambda report, scope, n: outputs.write_outputs(spark, {"b": spark.range(n), "a": spark.range(0)}, roots[report], scope)
    write("sales", "w1", 1), write("sales", "w2", 2), write("stock", "w1", 3), write("sales", "w1", 4)
    with pytest.raises(Exception):  # one output fails after the other was written
        broken = spark.range(1).select(F.raise_error(F.lit("stopped")).alias("x"))
        outputs.write_outputs(spark, {"b": spark.range(9), "a": broken}, roots["sales"], "w2")
    got = outputs.committed_runs(spark, roots).orderBy("run_no").collect()
    assert [(r.run_no, r.report, r.current, r.outputs[1].rows) for r in got] == [
        (1, "sales", False, 1), (2, "sales", True, 2), (3, "stock", True, 3), (4, "sales", True, 4)]
    assert all([o.output for o in r.outputs] == ["a", "b"] and r.outputs[0].rows == 0 for r in got)
    assert len({r.run_id for r in got}) == 4 and len({r.scope for r in got}) == 3 and got[0].scope == got[3].scope
    assert outputs.read_output(spark, roots["sales"], "b", "w2").count() == 2


def test_the_run_committed_last_is_current(spark, tmp_path, monkeypatch):
    # A run that began first but took longer replaces one that began later.
    ids = iter([f"{2:020d}-x", f"{1:020d}-y"])
    monkeypatch.setattr(outputs, "new_run_id", lambda: next(ids))
    for n in (5, 6):
        outputs.write_outputs(spark, {"a": spark.range(n)}, str(tmp_path), "w1")
    assert outputs.read_output(spark, str(tmp_path), "a", "w1").count() == 6


def test_reports_with_other_targets_are_kept_apart():
    scope = Scope(years=(2025, 2026), week=40)
    keys = {reports.commercial_scope_key(scope, target_store=store) for store in ("", "plan", "saved")}
    assert len(keys) == 3


def test_outputs_are_written_compactly(spark, tmp_path):
    outputs.write_outputs(spark, {"a": spark.range(5)}, str(tmp_path), "w1")
    assert all(".zstd." in f for f in outputs.read_output(spark, str(tmp_path), "a", "w1").inputFiles())


def test_aggregates_of_a_report_set_are_shuffled_without_the_shipment_id(spark, small_folder):
    lines = jobs.lines(spark, small_folder)
    for grain in (shipments.shipment_grain(lines), reports.commercial_grain(lines)):
        assert grain.where("shipment_id is null").isEmpty()
    plan = shipments.shipment_grain(lines)._jdf.queryExecution().executedPlan().toString()
    keys = re.findall(r"hashpartitioning\(.*|keys=\[[^\]]*", plan)
    assert keys and not any("shipment_id" in p for p in keys)
    assert "shipment_id" not in reports.COMMERCIAL_GRAIN
