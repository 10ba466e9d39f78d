"""Weeks as known at another time, on small made-up uploads worked out by hand."""

import datetime as dt

from cargobloom.operators.restatement import booking_pace, week_restatement
from cargobloom.sources.order_lines import normalize_lines
from cargobloom.sources.uploads import upload_periods
from tests import builders

HEADER = list(builders.REQUIRED_COLUMNS)


def _lines(spark, uploads, rows):
    lines = normalize_lines(builders.raw_lines(spark, [{"file_id": f, **builders.line(**cells)} for f, cells in rows]), builders.airports(spark))
    return lines.join(upload_periods(builders.uploads(spark, uploads)), "file_id")


def test_upload_periods(spark):
    at = lambda day, hour=0: dt.datetime(2026, 1, day, hour)
    files = [(1, "a", at(1), HEADER), (2, "a", at(3), HEADER[1:]), (3, "a", at(5), HEADER), (4, "a", at(5), HEADER), (5, "b", at(2), HEADER)]
    got = {r.file_id: (r.uploaded_at, r.replaced_at) for r in upload_periods(builders.uploads(spark, files)).collect()}
    assert got == {1: (at(1), at(5)), 3: (at(5), at(5)), 4: (at(5), None), 5: (at(2), None)}


def test_week_restatement(spark):
    # Week 20 of 2026 runs from 11 to 17 May.
    end = dt.datetime(2026, 5, 18)
    uploads = [
        (1, "a", dt.datetime(2026, 5, 1), HEADER), (2, "a", dt.datetime(2026, 6, 1), HEADER),  # replaced after the week
        (3, "b", end, HEADER), (4, "c", dt.datetime(2026, 5, 2), HEADER), (5, "c", dt.datetime(2026, 5, 3), HEADER),
    ]
    rows = [(1, {"price": 10}), (1, {"price": 10}), (2, {"price": 30}), (3, {"price": 7, "dest": "BBB"}), (4, {"price": 99}), (5, {"price": 1}),
            (2, {"week": 23}), (2, {"week": 54}), (2, {"year": None})]
    got = week_restatement(_lines(spark, uploads, rows), dt.datetime(2026, 6, 7)).collect()
    assert {r.country: (r.lines_then, r.lines_now, r.fob_then, r.fob_now, r.fob_change, r.unseen) for r in got} == {
        "Aland": (3, 2, 21, 31, 10, False), "Bland": (0, 1, 0, 7, 7, True)}
    assert week_restatement(_lines(spark, uploads, rows), end - dt.timedelta(seconds=1)).isEmpty()
    assert week_restatement(_lines(spark, uploads, rows), end).count() == 2


def test_booking_pace(spark):
    now = dt.datetime(2026, 5, 11)  # a Monday; the week that begins now isn't ahead
    then = now - dt.timedelta(days=364)
    uploads = [(1, "a", then, HEADER), (2, "a", dt.datetime(2025, 7, 1), HEADER), (3, "b", now, HEADER), (4, "c", then + dt.timedelta(seconds=1), HEADER)]
    rows = [
        (1, {"year": 2025, "week": 21, "price": 40}), (2, {"year": 2025, "week": 21, "price": 50}), (4, {"year": 2025, "week": 21, "price": 5}),
        (3, {"week": 21, "price": 60}), (3, {"week": 20, "price": 1000}), (3, {"week": 22, "price": 8, "dest": "BBB"}),
        (4, {"year": 2025, "week": 30, "price": 3}),  # known only later: no row of its own
        (3, {"year": 2027, "week": 1, "price": 2}),
    ]
    got = {(r.delivery_year, r.delivery_week, r.country): tuple(r)[3:] for r in booking_pace(_lines(spark, uploads, rows), now).collect()}
    assert got == {
        (2026, 21, "Aland"): (60, 40, 55, 50.0), (2026, 22, "Bland"): (8, 0, 0, None), (2027, 1, "Aland"): (2, 0, 0, None)}
