"""Alerts of two weeks side by side, and the detectors on shipments instead of lines."""

from pyspark.sql import functions as F

from cargobloom.operators import alerts
from cargobloom.plans import jobs
from cargobloom.session import materialize
from tests.builders import line, lines

FEED = "seq int, category string, severity string, subject string, metric double"


def test_alerts_pair_by_category_and_subject(spark):
    before = spark.createDataFrame([
        (1, "customer_decline", "warning", "Acme", -30.0), (1, "customer_decline", "warning", "Bloom", -25.0),
        (2, "behind_target", "warning", "Acme", 0.8), (5, "concentration", "warning", "Acme, Bloom", 6.0)], FEED)
    now = spark.createDataFrame([
        (1, "customer_decline", "critical", "Acme", -60.0), (1, "customer_decline", "warning", "acme", -20.0),
        (5, "concentration", "warning", "Bloom, Acme", 7.0)], FEED)
    assert {tuple(r) for r in alerts.alert_changes(before, now).collect()} == {
        ("customer_decline", "Acme", "ongoing", "warning", "critical", -30.0, -60.0),
        ("customer_decline", "acme", "new", None, "warning", None, -20.0),
        ("customer_decline", "Bloom", "resolved", "warning", None, -25.0, None),
        ("behind_target", "Acme", "resolved", "warning", None, 0.8, None),
        ("concentration", "Bloom, Acme", "ongoing", "warning", "warning", 6.0, 7.0),
    }
    assert {r.subject for r in alerts.alert_changes(before, now.limit(0)).collect()} == {"Acme", "Bloom", "Acme, Bloom"}


def test_changes_hold_this_weeks_feed(spark, odd_folder):
    changes = jobs.alert_changes(spark, odd_folder).where("change != 'resolved'").select("category", "subject", "severity_now", "metric_now")
    feed = jobs.alert_feed(spark, odd_folder).select("category", "subject", "severity", "metric")
    assert sorted(map(tuple, changes.collect())) == sorted(map(tuple, feed.collect())) and feed.count() > 0


def test_summary_counts_by_hand(spark):
    # Made-up sales: Acme falls by half, Bloom is new and buys once, Bland misses week 26, Aland is behind its target.
    df = materialize(lines(spark, [
        line("Acme", 2025, 20, price=1000), line("Acme", 2026, 20, price=500), line("Bloom", 2026, 22, price=10),
        line("Other", 2025, 26, dest="BBB", price=50), line("Other", 2026, 25, dest="BBB", price=50),
    ]), "lines")
    targets = spark.createDataFrame([("Aland", 30.0), ("Bland", 0.0)], "country string, target_pct double")
    expected = (1, 1, 1, 1, 0, 4, "OK", None)
    for rows in (df, alerts.alert_grain(df)):
        feed = alerts.alert_feed(rows, targets, 2026, 26)
        assert tuple(alerts.alert_summary(feed).first()) == expected
    assert feed.where("severity = 'critical'").select(F.collect_set("category")).first()[0] == ["customer_decline"]
