"""Alert counts for every as-of week of a year in one pass per detector.

Running the five detectors once per week would scan the lines 5 x 52 times.
Instead each detector aggregates lines once to (key, year, week) and spreads
each aggregate to the as-of weeks whose year-to-date window contains it (a
bounded explode: at most the number of as-of weeks per row), so the weekly
windows become plain group-bys. Top-n choices per week are row_number
filters partitioned by week, which Spark limits per task before the shuffle.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargobloom.operators.alerts import ALERT_CATEGORIES
from cargobloom.operators.commercial import in_year
from cargobloom.operators.scope import market_filter
from cargobloom.schema import DEFAULT_EXCLUDED_MARKETS

Markets = Sequence[str]


def _spread(week: Column, first: int, last: int) -> Column:
    """As-of weeks W in [first, last] whose window (delivery_week <= W) holds `week`."""
    return F.explode(F.sequence(F.greatest(week, F.lit(first)), F.lit(last)))


def _weekly(lines: DataFrame, keys: Sequence[str], years: Sequence[int], last: int, value: str = "total_price"):
    """Per (keys, year, week <= last) sums, then spread to every as-of week at or after the line's week."""
    agg = (
        lines.where(F.col("delivery_year").isin(list(years)) & (F.col("delivery_week") <= last))
        .groupBy(*keys, "delivery_year", "delivery_week")
        .agg(F.sum(value).alias("v"), F.count(F.lit(1)).alias("n"))
    )
    return agg.select(*keys, "delivery_year", "v", "n", _spread(F.col("delivery_week"), 1, last).alias("as_of_week"))


def _customer_decline(lines, year, weeks_last, threshold=20.0, top_n=20, critical=50.0, excluded=()):
    base = lines.where(market_filter(excluded) & F.col("customer_name").isNotNull())
    ytd = _weekly(base, ["customer_name"], (year, year - 1), weeks_last).groupBy("as_of_week", "customer_name").agg(
        F.sum(in_year(year, "v")).alias("cur"), F.sum(in_year(year - 1, "v")).alias("prev"),
        F.sum(in_year(year, "n")).alias("n_cur"),
    ).where(F.col("n_cur") > 0).withColumn("cur", F.coalesce("cur", F.lit(0))).withColumn(
        "prev", F.coalesce("prev", F.lit(0)))
    w = Window.partitionBy("as_of_week").orderBy(F.desc("cur"), F.asc("customer_name"))
    top = ytd.withColumn("r", F.row_number().over(w)).where(F.col("r") <= top_n)
    drop = F.col("cur") - F.col("prev")
    t, c = F.lit(threshold).cast("decimal(10,4)"), F.lit(critical).cast("decimal(10,4)")
    hits = top.where((F.col("prev") > 0) & (drop * 100 <= -t * F.col("prev")))
    return hits.groupBy("as_of_week").agg(
        F.count(F.lit(1)).alias("alerts"), F.count_if(drop * 100 <= -c * F.col("prev")).alias("critical")
    )


def _behind_target(lines, targets, year, weeks_last, tolerance=0.9, critical=0.7, excluded=()):
    base = lines.where(market_filter(excluded))
    cur = _weekly(base, ["country"], (year,), weeks_last).groupBy("as_of_week", "country").agg(
        F.sum("v").alias("fob_cur"))
    prev = base.where(F.col("delivery_year") == year - 1).groupBy("country").agg(F.sum("total_price").alias("prev_full"))
    first_ytd = lines.where((F.col("delivery_year") == year) & F.col("delivery_week").isNotNull()).agg(
        F.min("delivery_week")).scalar()
    grid = targets.where(F.col("target_pct") != 0).select(
        "country", "target_pct", F.explode(F.sequence(F.lit(1), F.lit(weeks_last))).alias("as_of_week"))
    full = F.col("prev_full").cast("double") * (1.0 + F.col("target_pct") / 100.0)
    req = full * F.col("as_of_week") / 52.0
    ratio = F.try_divide(F.coalesce(F.col("fob_cur"), F.lit(0)).cast("double"), req)
    joined = grid.join(prev, "country", "left").join(cur, ["country", "as_of_week"], "left")
    hits = joined.where(
        (F.col("as_of_week") >= first_ytd) & (F.col("prev_full") > 0) & (req > 0) & (ratio < tolerance))
    return hits.groupBy("as_of_week").agg(
        F.count(F.lit(1)).alias("alerts"), F.count_if(ratio < critical).alias("critical"))


def _missing_week(lines, year, weeks_last, excluded=()):
    per = (
        lines.where(market_filter(excluded) & F.col("delivery_year").isin(year, year - 1, year - 2)
                    & F.col("delivery_week").between(1, weeks_last))
        .groupBy("country", "delivery_week")
        .agg(F.count(in_year(year, F.lit(1))).alias("now"),
             F.sum(in_year(year - 1, "total_price")).alias("f1"),
             F.sum(in_year(year - 2, "total_price")).alias("f2"))
    )
    hits = per.where((F.col("now") == 0) & ((F.col("f1") > 0) | (F.col("f2") > 0)))
    return hits.groupBy(F.col("delivery_week").alias("as_of_week")).agg(
        F.count(F.lit(1)).alias("alerts"), F.lit(0).cast("bigint").alias("critical"))


def _new_no_repeat(lines, year, weeks_last, weeks_window=8, quiet_weeks=2, excluded=()):
    active = market_filter(excluded) & (F.col("delivery_year") == year) & F.col("delivery_week").isNotNull()
    weeks = (
        lines.where(F.col("customer_name").isNotNull() & ((F.col("delivery_year") < year) | active))
        .groupBy("customer_name")
        .agg(F.min("delivery_year").alias("first_year"), F.array_sort(F.collect_set(F.when(active, F.col("delivery_week")))).alias("ws"))
        .where(F.col("first_year") == year)
    )
    w1 = F.col("ws")[0]
    w2 = F.get(F.col("ws"), 1)
    lo = F.greatest(w1 + quiet_weeks, F.lit(1))
    hi = F.least(w1 + weeks_window, F.coalesce(w2 - 1, F.lit(weeks_last)), F.lit(weeks_last))
    spread = weeks.where((w1 >= 1) & (lo <= hi)).select(F.explode(F.sequence(lo, hi)).alias("as_of_week"))
    return spread.groupBy("as_of_week").agg(
        F.count(F.lit(1)).alias("alerts"), F.lit(0).cast("bigint").alias("critical"))


def _concentration(lines, year, weeks_last, top_n=5, delta_pp=5.0, excluded=()):
    base = lines.where(market_filter(excluded))
    totals = _weekly(base, [], (year, year - 1), weeks_last).groupBy("as_of_week", "delivery_year").agg(
        F.sum("v").alias("total"))
    cust = _weekly(base.where(F.col("customer_name").isNotNull()), ["customer_name"], (year, year - 1), weeks_last
                   ).groupBy("as_of_week", "delivery_year", "customer_name").agg(F.sum("v").alias("fob"))
    w = Window.partitionBy("as_of_week", "delivery_year").orderBy(F.desc("fob"), F.asc("customer_name"))
    top = cust.withColumn("r", F.row_number().over(w)).where(F.col("r") <= top_n).groupBy(
        "as_of_week", "delivery_year").agg(F.sum("fob").alias("top_fob"))
    share = totals.where(F.col("total") > 0).join(top, ["as_of_week", "delivery_year"], "left").select(
        "as_of_week", "delivery_year",
        (F.coalesce("top_fob", F.lit(0)).cast("double") / F.col("total").cast("double") * 100.0).alias("share"))
    both = share.groupBy("as_of_week").agg(
        F.max(in_year(year, "share")).alias("cur"), F.max(in_year(year - 1, "share")).alias("prev"))
    hits = both.where(F.col("cur").isNotNull() & F.col("prev").isNotNull()
                      & ((F.col("cur") - F.col("prev")) >= delta_pp))
    return hits.groupBy("as_of_week").agg(
        F.count(F.lit(1)).alias("alerts"), F.lit(0).cast("bigint").alias("critical"))


def alert_backfill(
    lines: DataFrame, targets: DataFrame, year: int, weeks_last: int = 52,
    excluded: Markets = DEFAULT_EXCLUDED_MARKETS,
) -> DataFrame:
    """(as_of_week, category, alerts, critical) for every as-of week 1..weeks_last; zero counts included."""
    parts = {
        "customer_decline": _customer_decline(lines, year, weeks_last, excluded=excluded),
        "behind_target": _behind_target(lines, targets, year, weeks_last, excluded=excluded),
        "missing_week": _missing_week(lines, year, weeks_last, excluded=excluded),
        "new_no_repeat": _new_no_repeat(lines, year, weeks_last, excluded=excluded),
        "concentration": _concentration(lines, year, weeks_last, excluded=excluded),
    }
    counts = None
    for cat, df in parts.items():
        df = df.select("as_of_week", F.lit(cat).alias("category"), "alerts", "critical")
        counts = df if counts is None else counts.unionByName(df)
    grid = lines.sparkSession.range(1, weeks_last + 1).select(
        F.col("id").cast("int").alias("as_of_week"),
        F.explode(F.array(*[F.lit(c) for c in ALERT_CATEGORIES])).alias("category"),
    )
    return grid.join(counts, ["as_of_week", "category"], "left").select(
        F.col("as_of_week").cast("int"), "category",
        F.coalesce("alerts", F.lit(0)).cast("bigint").alias("alerts"),
        F.coalesce("critical", F.lit(0)).cast("bigint").alias("critical"),
    )
