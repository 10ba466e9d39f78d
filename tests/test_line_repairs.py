"""Cells that reports can't use, and lines completed from their waybill, on made-up lines worked out by hand."""

import datetime as dt

import pytest

from cargobloom.operators.drivers import fob_change_drivers
from cargobloom.sources.cell_checks import unusable_cells
from cargobloom.sources.waybills import repair_lines
from tests import builders
from tests.builders import line, lines


@pytest.mark.parametrize("column,good,bad", [
    ("delivery_year", ["2026", " 2026.0", "9999"], ["", None, "0", "10000", "2026.5", "next"]),
    ("delivery_week", ["1", "53", "5e1"], ["0", "54", "-3", "W20", None]),
    ("total_quantity", ["0", "-2", ".5", "1e3"], ["1,250", "", None, "NaN", "1e40"]),
    ("total_price", ["0.00", "99999999999999"], ["$5", "0x10", "999999999999999"]),
    ("destination", ["AAA", "x (bbb)"], ["ZZZ", "", None]),
    ("customer_name", ["-", " A "], [None, "", " \t"]),
    ("supply_source_name", ["Farm"], [None, " "]),
])
def test_each_column_has_its_rule(spark, column, good, bad):
    rows = [{**line(), column: cell} for cell in good + bad + bad[:1]]
    raw = builders.raw_lines(spark, rows)
    got = {(r.column_name, r.cell): r.lines for r in unusable_cells(raw, builders.uploads(spark), builders.airports(spark)).collect()}
    assert got == {(column, cell): 1 + (cell == bad[0]) for cell in bad}


def test_weeks_are_checked_against_their_year_and_replaced_uploads_left_out(spark):
    header = list(builders.REQUIRED_COLUMNS)
    files = [(1, "a.xlsx", dt.datetime(2026, 1, 1), header), (2, "a.xlsx", dt.datetime(2026, 1, 2), header)]
    rows = [line(year=2025, week=53), line(year=2026, week=53), line(year="?", week=53), line(year="?", week=54)]
    raw = builders.raw_lines(spark, [{**r, "file_id": f} for r in rows for f in (1, 2)])
    got = {tuple(r) for r in unusable_cells(raw, builders.uploads(spark, files), builders.airports(spark)).collect()}
    assert got == {(2, "a.xlsx", "delivery_week", "53", 1), (2, "a.xlsx", "delivery_week", "54", 1), (2, "a.xlsx", "delivery_year", "?", 2)}


def test_missing_facts_come_from_the_waybill(spark):
    rows = [
        line(customer="Acme", awb_number="1 ", notes="whole"),
        line(customer=None, year=None, origin=" ", dest="nowhere", awb_number=" 1", notes="all"),
        line(customer="Acme", awb_number="2"), line(customer="acme", awb_number="2", dest="BBB"),
        line(customer="", week=60, dest="", awb_number="2", notes="week only"),
        line(customer=None, awb_number=" ", notes="no waybill"), line(customer=None, awb_number=None, notes="no waybill"),
        line(customer=None, awb_number="3", notes="nobody knows"),
    ]
    before = lines(spark, rows)
    repaired = repair_lines(before)
    assert repaired.columns == [*before.columns, "filled"] and repaired.count() == len(rows)
    got = {r.notes: r for r in repaired.where("notes is not null").collect()}
    whole, filled, week = got["whole"], got["all"], got["week only"]
    assert filled.filled == "market, week, customer, origin" and filled.shipment_id == whole.shipment_id and filled.destination == "nowhere"
    assert (week.filled, week.delivery_week, week.customer_name, week.country) == ("week", 20, "", "Unknown")
    assert all(got[n].filled == "" and got[n].customer_name is None for n in ("no waybill", "nobody knows"))


def test_change_drivers(spark):
    rows = [
        line(year=2025, crop="Rose", qty=100, price=100), line(year=2026, crop=" Rose", qty=120, price=132),
        line(year=2025, dest="BBB", crop="Rose", qty=10, price=10), line(year=2025, dest="BBB", crop="Lily", qty=10, price=30),
        line(year=2026, dest="BBB", crop="Rose", qty=5, price=5), line(year=2026, dest="BBB", crop="Lily", qty=15, price=45),
        line(year=2026, dest="BBB", crop="Fern", qty=1, price=9), line(year=2025, dest="BBB", crop=None, qty=0, price=2),
        line(year=2024, dest="CCC"),
    ]
    got = {r.country: tuple(r)[1:] for r in fob_change_drivers(lines(spark, rows), 2026).collect()}
    assert got == {"Aland": (132, 100, 12, 20, 0, 0), "Bland": (59, 42, 0, 0, 10, 7)}
