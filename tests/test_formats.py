"""Report formatting."""

from decimal import Decimal

from cargobloom.functions.formatting import format_report


def test_report_formats(spark):
    df = spark.createDataFrame(
        [(Decimal("1234.5"), 12.345, None, Decimal("-99.6"), 5, Decimal("1234.9"))],
        "fob decimal(28,4), pct double, missing double, diff decimal(28,4), delivery_week int, units decimal(28,4)")
    r = format_report(df, {"fob": "money", "pct": "pct", "missing": "pct", "diff": "delta",
                           "delivery_week": "week", "units": "count"}).first().asDict()
    assert r == {"Fob": "$ 1,234", "Pct": "+12.3%", "Missing": "—", "Diff": "▼ $ 100", "Delivery Week": "W5",
                 "Units": "1,234"}
    money2 = format_report(df.select("fob"), {"fob": "money2"}, title_headers=False).first().fob
    assert money2 == "$ 1,234.50"
