"""Hand-worked cases of the business rules, on small invented rows."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from cargobloom.operators import alerts, commercial, logistics
from cargobloom.operators import shipments
from cargobloom.operators.scope import commercial_scope
from cargobloom.sources import order_lines as ol
from cargobloom.sources.targets import load_targets
from cargobloom.sources.uploads import current_files, validate_upload_headers
from tests.builders import airports, line, lines, raw_lines, uploads


def test_cells_are_coerced(spark):
    df = ol.coerce_order_values(raw_lines(spark, [
        {"delivery_year": "2026.0", "delivery_week": "05", "total_price": "12.5", "total_quantity": "1e3"},
        {"delivery_year": " 2026 ", "delivery_week": "wk5", "total_price": "abc", "total_quantity": "1,200"},
        {"delivery_year": "2026.5", "delivery_week": "0", "total_price": "", "total_quantity": "NaN"},
        {"delivery_year": "n/a", "delivery_week": "54", "total_price": "-0.00005", "total_quantity": "inf"},
        {"delivery_year": None, "delivery_week": "12.5", "total_price": "0x1F", "total_quantity": "-40"},
    ])).collect()
    assert [(r.delivery_year, r.delivery_week) for r in df] == [(2026, 5), (2026, None), (None, 0), (None, 54),
                                                                 (None, None)]
    assert [r.total_price for r in df] == [Decimal("12.5"), 0, 0, Decimal("-0.0001"), 0]
    assert [r.total_quantity for r in df] == [1000, 0, 0, 0, -40]


def test_header_check(spark):
    up = uploads(spark, [
        (1, "a.xlsx", dt.datetime(2026, 1, 1), [" total_price ", "delivery_year", "customer_name",
                                                "supply_source_name", "total_quantity", "Notes", "awb_number"]),
    ])
    r = validate_upload_headers(up).first()
    assert not r.valid
    assert r.missing_columns == "delivery_week, destination"
    assert r.absent_optional == "secondary_customer_name, crop_name, variety_name, order_type, product"
    assert r.extra_columns == 2


def test_latest_valid_upload_of_a_name_wins(spark):
    req = ["delivery_year", "delivery_week", "customer_name", "supply_source_name", "destination",
           "total_quantity", "total_price"]
    t = dt.datetime(2026, 1, 1)
    up = uploads(spark, [(1, "x", t, req), (2, "x", t + dt.timedelta(1), req),
                         (3, "x", t + dt.timedelta(2), req[:-1]), (4, "y", t, req), (5, "y", t, req)])
    assert sorted(r.file_id for r in current_files(up).collect()) == [2, 5]


def test_airport_codes(spark):
    dests = ["mia", "Miami (MIA)", "MIA1", "New York JFK", "São Paulo GRU", "KMIA", "Canberra", "xy", None,
             " abc ", "City Intl Airport / ABC", "", "Éabc"]
    df = spark.createDataFrame([(d,) for d in dests], "destination string")
    got = [r.c for r in df.select(ol.airport_code(F.col("destination")).alias("c")).collect()]
    assert got == ["MIA", "MIA", "MIA", "NEW", "GRU", "KMI", "CAN", "XY", "NAN", "ABC", "ABC", "", "ÉAB"]


def test_shipment_id_and_counts(spark):
    df = lines(spark, [line(week=5), line(week=5), line(customer=None, week=5)])
    ids = sorted(r.shipment_id for r in df.collect())
    assert ids == ["Acme|2026-W05|Farm→AAA", "Acme|2026-W05|Farm→AAA", "nan|2026-W05|Farm→AAA"]
    c = shipments.shipment_count(df).first()
    assert (c.ships, c.shipment_ids, c.lines) == (1, 2, 3)


def test_horizon_history_future_split_at_year_end(spark):
    rows = [line(year=y, week=w) for y, w in
            [(2025, 1), (2026, 50), (2026, 51), (2026, 52), (2026, 53), (2027, 1), (2027, 2), (2027, 3), (2024, 52),
             (2026, 0), (2025, 53)]]
    df = lines(spark, rows)
    hz = {(r.delivery_year, r.delivery_week): (r.week_offset, r.stage)
          for r in logistics.horizon_lines(df, 2026, 52).collect()}
    assert hz == {(2026, 51): (-1, "Quality Follow-up"), (2026, 52): (0, "Arrival Monitoring"),
                  (2026, 53): (1, "Dispatch Closure"), (2027, 1): (2, "Document Review"),
                  (2027, 2): (3, "Advance Preview")}
    hist = sorted((r.delivery_year, r.delivery_week) for r in logistics.history_lines(df, 2026, 52).collect())
    assert hist == [(2025, 1), (2026, 50)]
    fut = sorted((r.delivery_year, r.delivery_week) for r in logistics.future_lines(df, 2026, 52).collect())
    assert fut == [(2027, 3)]
    wk = logistics.horizon_weekly_breakdown(logistics.horizon_lines(df, 2026, 52).where("week_offset < 0"),
                                            2026, 52).collect()
    assert len(wk) == 5 and sum(r.lines for r in wk) == 1


def test_drilldown_children_add_up(spark):
    rows = [line(customer=c, dest=d, week=w, price=p) for c, d, w, p in
            [("A", "AAA", 10, 5), ("A", "AAA", 10, 7), ("B", "AAA", 11, 1), ("C", "BBB", 10, 2), (None, "BBB", 10, 3)]]
    dd = logistics.history_drilldown(lines(spark, rows)).collect()
    by = {}
    for r in dd:
        by.setdefault(r.level, []).append(r)
    assert sum(r.fob for r in by["country"]) == sum(r.fob for r in by["shipment"]) == 18
    assert sum(r.lines for r in by["airport"]) == 5
    assert sum(r.ships for r in by["country"]) == 3


def test_behind_target_prorates_the_full_prior_year(spark):
    rows = [line(customer="A", year=2025, week=w, price=p) for w, p in [(10, 2000), (40, 3200)]]
    rows += [line(customer="A", year=2026, week=10, price=2500)]
    df = lines(spark, rows)
    tg = spark.createDataFrame([("Aland", 20.0)], "country string, target_pct double")
    r = alerts.alert_behind_target(df, tg, 2026, 26).first()
    assert round(r.required_by_now, 2) == 3120.0 and round(r.pace_ratio, 4) == 0.8013
    assert round(r.gap, 2) == 620.0 and r.severity == "warning"


def test_customer_decline_cases(spark):
    rows = []
    for c, cur in (("w", 800), ("c", 500), ("none", 801)):
        rows += [line(customer=c, year=2025, price=1000), line(customer=c, year=2026, price=cur)]
    rows += [line(customer="gone", year=2025, price=1000)]
    got = {r.customer: r.severity for r in alerts.alert_customer_decline(lines(spark, rows), 2026, 26).collect()}
    assert got == {"w": "warning", "c": "critical"}


def test_missing_week_cases(spark):
    rows = [line(dest="AAA", year=2025, week=26, price=100), line(dest="AAA", year=2024, week=26, price=900),
            line(dest="BBB", year=2025, week=26, price=0), line(dest="BBB", year=2024, week=26, price=900),
            line(dest="CCC", year=2025, week=26, price=100), line(dest="CCC", year=2026, week=26, price=0)]
    got = {r.country: (r.year_referenced, r.prev_fob) for r in
           alerts.alert_missing_week(lines(spark, rows), 2026, 26).collect()}
    assert got == {"Aland": (2025, 100), "Bland": (2024, 900)}


def test_new_no_repeat_cases(spark):
    rows = [line(customer=f"only{w}", week=w) for w in (17, 18, 24, 25)]
    rows += [line(customer="twice", week=20), line(customer="twice", week=20)]
    rows += [line(customer="two_weeks", week=20), line(customer="two_weeks", week=22)]
    rows += [line(customer="old", week=20), line(customer="old", year=2025, week=3, dest="NLX")]
    rows += [line(customer="later", week=20), line(customer="later", week=30)]
    got = sorted(r.customer for r in alerts.alert_new_no_repeat(lines(spark, rows), 2026, 26).collect())
    assert got == ["later", "only18", "only24", "twice"]


def test_concentration_rise(spark):
    rows = [line(customer=f"c{i}", year=2025, price=100) for i in range(10)]
    rows += [line(customer=f"c{i}", year=2026, price=120 if i < 5 else 80) for i in range(10)]
    r = alerts.alert_concentration(lines(spark, rows), 2026, 26).first()
    assert (round(r.previous_share, 6), round(r.current_share, 6), round(r.delta_pp, 6)) == (50.0, 60.0, 10.0)


def test_load_targets_latest_usable_save_wins(spark):
    saves = spark.createDataFrame([
        (1, dt.datetime(2026, 1, 1), "u", 2026, '{"A": 10, "B": " 5 "}'),
        (2, dt.datetime(2026, 2, 1), "u", 2026, '{"A": "abc", "C": null, "A": 7}'),
        (3, dt.datetime(2026, 3, 1), "u", 2026, '{"A": 1'),
        (4, dt.datetime(2026, 2, 1), "u", 2027, '[["A", 1]]'),
    ], "save_id bigint, saved_at timestamp, saved_by string, year int, targets string")
    got = {(r.year, r.country): (r.target_pct, r.save_id) for r in load_targets(saves).collect()}
    assert got == {(2026, "A"): (7.0, 2), (2026, "C"): (0.0, 2)}


def test_country_status_ships_count_distinct_ids(spark):
    rows = [line(customer="a", week=5), line(customer="a", week=5), line(customer="a", week=6),
            line(customer="b", year=2025, week=5)]
    r = commercial.country_status(lines(spark, rows), 2026).first()
    assert (r.ships_cur, r.ships_prev, r.status) == (2, 1, "Strong growth")


def test_blank_and_spaced_crops(spark):
    rows = [line(crop=None), line(crop="  "), line(crop=" Rose "), line(crop="rose")]
    from cargobloom.operators.scope import crop_lines
    assert sorted(r.crop_name for r in crop_lines(lines(spark, rows)).collect()) == ["Rose", "rose"]
    assert sorted(r.crop_name for r in crop_lines(lines(spark, rows), ["Rose"]).collect()) == ["Rose"]


def test_weeks_ahead_counts_week_numbers_only(spark):
    rows = [line(year=2027, week=5), line(year=2028, week=5), line(year=2027, week=9)]
    fut = logistics.future_lines(lines(spark, rows), 2026, 52)
    assert logistics.future_kpis(fut).first().weeks_ahead == 2


def test_only_whole_json_objects_are_usable_saves(spark):
    from datetime import datetime

    from cargobloom.sources.targets import load_targets

    # Made-up save bodies: the first is valid, the later ones are not JSON objects.
    bodies = ['{"A": 1}', '{"A": 2} trailing', "{'A': 2}", '{"A": 2}{"B": 3}', "[]", "", None]
    saves = spark.createDataFrame(
        [(i, datetime(2026, 1, 1 + i), 2026, b) for i, b in enumerate(bodies)], "save_id long, saved_at timestamp, year int, targets string")
    assert [(r.country, r.target_pct) for r in load_targets(saves).collect()] == [("A", 1.0)]
