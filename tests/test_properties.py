"""Properties of the reports that hold for any data."""

import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from cargobloom.operators import commercial
from cargobloom.plans import jobs
from cargobloom.sources import order_lines as ol
from tests.builders import airports


def test_shares_sum_to_100(spark, small_folder):
    pareto = jobs.customer_pareto(spark, small_folder)
    total = pareto.agg(F.sum("share_pct")).first()[0]
    assert abs(total - 100.0) < 1e-6
    assert abs(pareto.agg(F.max("cum_pct")).first()[0] - 100.0) < 1e-9


@pytest.mark.parametrize("report", ["country_status", "customer_pareto", "dimension_values", "product_trend",
                                    "alert_feed", "history_drilldown", "seasonality_matrix"])
def test_results_do_not_depend_on_partitioning(spark, small_folder, report):
    before = sorted(map(tuple, getattr(jobs, report)(spark, small_folder).collect()), key=str)
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = sorted(map(tuple, getattr(jobs, report)(spark, small_folder).collect()), key=str)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert before == after


def test_no_python_evaluation_in_report_plans(spark, small_folder):
    skip = {"commercial_report", "logistics_report", "export_extracts", "save_targets", "stream_order_lines",
            "alert_feed"}
    names = [n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))
             and getattr(getattr(jobs, n), "__module__", "") == jobs.__name__ and n not in skip
             and n not in {"lines", "scoped"}]
    for name in names:
        plan = getattr(jobs, name)(spark, small_folder)._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan and "PythonUDF" not in plan, name


def test_snapshot_reader_formats_and_missing_columns(spark):
    folder = tempfile.mkdtemp(prefix="snap-")
    # Invented rows.
    rows = [("2026", "5", "Acme", "Farm", "AAA", "10", "1.5", "Rose"),
            ("2026.0", "wk6", "Beta", "Farm", " bbb ", "abc", "2", None)]
    cols = ["delivery_year", "delivery_week", " customer_name", "supply_source_name", "destination",
            "total_quantity", "total_price", "crop_name"]
    df = spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in cols))
    df.write.option("header", "true").csv(os.path.join(folder, "csv"))
    df.toDF(*[c.strip() for c in cols]).write.json(os.path.join(folder, "json"))
    for fmt in ("csv", "json"):
        got = ol.load_order_line_snapshot(spark, os.path.join(folder, fmt), airports(spark), fmt)
        assert sorted((r.customer_name, r.delivery_week, str(r.total_price), r.country, r.crop_name)
                      for r in got.collect()) == [("Acme", 5, "1.5000", "Aland", "Rose"),
                                                  ("Beta", None, "2.0000", "Bland", "")]
    with pytest.raises(ol.MissingColumnsError, match="destination, total_price"):
        ol.conform_schema(df.drop("destination", "total_price"))


# Keys whose number of values is bounded independently of the data volume: range buckets
# (a parameter) and countries (from the airport table).
BOUNDED_KEYS = ("keys=[_bucket]", "keys=[country")


def test_single_task_windows_only_over_bounded_tables(spark, small_folder):
    """A window without partitioning runs in one task; allow it only over bounded aggregates
    (limited top-n results never reach a single-partition exchange at all)."""
    skip = {"commercial_report", "logistics_report", "export_extracts", "save_targets", "stream_order_lines",
            "alert_feed", "lines", "scoped"}
    names = [n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))
             and getattr(getattr(jobs, n), "__module__", "") == jobs.__name__ and n not in skip]
    for name in names:
        plan = getattr(jobs, name)(spark, small_folder)._jdf.queryExecution().executedPlan().toString()
        rows = plan.split("\n")
        for i, row in enumerate(rows):
            if "Window [" in row and any("Exchange SinglePartition" in r for r in rows[i + 1:i + 3]):
                j = next(k for k in range(i + 1, i + 3) if "Exchange SinglePartition" in rows[k])
                below = re.sub(r"#\d+L?", "", rows[j + 1])
                assert any(key in below for key in BOUNDED_KEYS), (name, rows[j + 1])


def test_iso_week_start_matches_the_python_calendar(spark):
    import datetime as dt
    import random

    from cargobloom.functions.isoweek import iso_week_label, iso_week_start

    rng = random.Random(7)
    pairs = [(rng.randint(1, 9999), rng.randint(-2, 55)) for _ in range(3000)]
    pairs += [(y, w) for y in (1, 2004, 2009, 2015, 2020, 2025, 2026, 2027, 9998, 9999) for w in (0, 1, 52, 53, 54)]
    df = spark.createDataFrame(pairs, "y int, w int")
    got = {(r.y, r.w): (r.d, r.label) for r in df.select(
        "y", "w", iso_week_start(F.col("y"), F.col("w")).alias("d"),
        iso_week_label(F.col("y"), F.col("w"), iso_week_start(F.col("y"), F.col("w"))).alias("label"),
    ).collect()}
    for (y, w), (d, label) in got.items():
        try:
            expected = dt.date.fromisocalendar(y, w, 1)
        except ValueError:
            expected = None
        assert d == expected, (y, w)
        if expected is not None:
            assert label == f"Week {w}  ·  {expected.strftime('%b %d')}, {y}"
        else:
            assert label == f"Week {w} / {y}"


def _reference_cell(cell):
    """Plain-Python statement of the cell rules: (int or None, Decimal) for one cell."""
    import decimal
    import re as _re

    if cell is None:
        return None, decimal.Decimal(0)
    s = cell.strip()
    if not _re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", s):
        return None, decimal.Decimal(0)
    try:
        d = decimal.Decimal(s)
    except decimal.InvalidOperation:
        # An exponent beyond Python's decimal range: the value is zero or cannot fit any column.
        mantissa = _re.sub(r"[eE].*$", "", s)
        return (0 if _re.fullmatch(r"[+-]?[0.]*", mantissa) else None), decimal.Decimal(0)
    as_int = int(d) if d == d.to_integral_value() and -(2**31) <= d <= 2**31 - 1 else None
    try:
        amount = d.quantize(decimal.Decimal("0.0001"), rounding=decimal.ROUND_HALF_UP)
    except decimal.InvalidOperation:
        amount = None
    if amount is None or abs(amount) >= decimal.Decimal(10) ** 14:
        amount = decimal.Decimal(0)
    return as_int, amount


def test_cell_coercion_matches_a_plain_python_statement(spark):
    import random

    from cargobloom.functions.cells import coerce_cells

    rng = random.Random(11)
    parts = ["", "-", "+", "0", "5", "12", "2026", "1,250", ".", ".5", "5.", "e3", "E-2", "e-30", "e400", "x",
             " ", "\t", " ", "NaN", "inf", "0x1F", "99999999999999", "3.14159", "00", "1e3"]
    cells = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 4))) for _ in range(4000)]
    cells += [None, "2026.0", " 2026 ", "2026.5", "wk5", "1e-30", "12345678901234.56785", "0.00005", "-0.00005"]
    df = spark.createDataFrame([(c,) for c in cells], "cell string")
    got = coerce_cells(df.withColumn("n", F.col("cell")), ["cell"], ["n"], "_typed").collect()
    for r in got:
        as_int, amount = _reference_cell(r.cell)
        assert r.cell_typed == as_int, repr(r.cell)
        assert r.n_typed == amount, repr(r.cell)
