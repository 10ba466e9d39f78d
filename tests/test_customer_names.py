"""Customers behind several spellings, on small made-up lines worked out by hand."""

from cargobloom.operators.customer_names import customer_directory, customer_retention, lapsed_customers
from tests.builders import line, lines


def test_directory_joins_case_and_white_space(spark):
    spelled = {"Orchid Co": 3, "Orchid  Co ": 1, "ORCHID CO": 3, "orchid co": 2, "Orchid-Co": 1, "É Flores": 1, "é flores": 2, "　": 4, "": 1}
    rows = [line(customer=name, price=10) for name, n in spelled.items() for _ in range(n)] + [line(customer=None)]
    got = {r.customer_name: (r.customer, r.spellings, r.lines, r.fob) for r in customer_directory(lines(spark, rows)).collect()}
    assert got == {  # The form "Orchid Co" has four lines, one of them typed with other spaces.
        "Orchid Co": ("Orchid Co", 4, 3, 30), "Orchid  Co ": ("Orchid Co", 4, 1, 10), "ORCHID CO": ("Orchid Co", 4, 3, 30),
        "orchid co": ("Orchid Co", 4, 2, 20), "Orchid-Co": ("Orchid-Co", 1, 1, 10),
        "É Flores": ("é flores", 2, 1, 10), "é flores": ("é flores", 2, 2, 20)}


def test_directory_ties_go_by_code_point(spark):
    got = customer_directory(lines(spark, [line(customer="fleur"), line(customer="Fleur"), line(customer="FLEUR")])).collect()
    assert {r.customer for r in got} == {"FLEUR"}
    assert customer_directory(lines(spark, [])).isEmpty()


def test_lapsed_customers(spark):
    rows = [line(customer=c, year=y, week=w, price=p) for c, y, w, p in (
        ("Gone", 2025, 50, 5), ("GONE ", 2026, 2, 7), ("Gone", 2026, 2, 1),  # four weeks apart, then nothing for eleven
        ("Seasonal", 2025, 20, 1), ("Seasonal", 2026, 5, 1),
        ("Once", 2025, 3, 1),
        ("Back", 2026, 1, 1), ("Back", 2026, 2, 1), ("Back", 2026, 20, 1),  # ordered ahead
        ("Long", 2024, 1, 100), ("Long", 2024, 40, 10), ("Long", 2025, 1, 1), ("Long", 2025, 1, 0), ("Long", 2026, 60, 9),
    )]
    got = {r.customer: tuple(r)[1:] for r in lapsed_customers(lines(spark, rows), 2026, 13).collect()}
    # From 2025-W01 to 2026-W01 are 52 weeks; 2024-W01 lies exactly 52 weeks before 2025-W01.
    assert got == {"Gone": (2, 2026, 2, 11, 4, 13), "Long": (3, 2025, 1, 64, 39, 11)}


def test_weeks_of_long_years_count(spark):
    rows = [line(customer="Rosa", year=y, week=w) for y, w in ((2026, 51), (2026, 52))]
    assert lapsed_customers(lines(spark, rows), 2027, 1).first().weeks_since_last == 2


def test_customer_retention(spark):
    rows = [line(customer=c, year=y, week=w, price=p) for c, y, w, p in (
        ("A", 2025, 1, 10), ("a", 2025, 13, 5), ("A", 2025, 14, 3), ("A", 2025, 40, 2),
        ("B", 2025, 2, 1), ("B", 2025, 39, 100),  # its third period ends in week 40, its second had no line
        ("C", 2025, 29, 50), ("D", 2025, 41, 7), ("C", None, 1, 1),
    )]
    got = [tuple(r) for r in customer_retention(lines(spark, rows), 2025, 40).orderBy("period").collect()]
    assert got == [(2025, 0, 2, 2, 100.0, 16), (2025, 1, 2, 1, 50.0, 3), (2025, 2, 2, 1, 50.0, 100)]
