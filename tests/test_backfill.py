"""The all-weeks alert backfill against running the detectors week by week."""

import pytest
from pyspark.sql import functions as F

from cargobloom.operators import alerts, backfill
from cargobloom.plans import jobs


@pytest.mark.parametrize("which", ["small_folder", "odd_folder"])
def test_backfill_equals_weekly_detectors(spark, request, which):
    folder = request.getfixturevalue(which)
    lines = jobs.lines(spark, folder)
    targets = jobs.resolve_targets(spark, folder)
    got = {(r.as_of_week, r.category): (r.alerts, r.critical)
           for r in backfill.alert_backfill(lines, targets, 2026, 52).collect()}
    assert len(got) == 260
    for week in (1, 3, 8, 20, 33, 36, 40, 52):
        feed = alerts.alert_feed(lines, targets, 2026, week)
        counts = {r.category: (r.n, r.c) for r in feed.groupBy("category").agg(
            F.count(F.lit(1)).alias("n"), F.count_if(F.col("severity") == "critical").alias("c")).collect()}
        for cat in alerts.ALERT_CATEGORIES:
            assert got[(week, cat)] == counts.get(cat, (0, 0)), (week, cat)
