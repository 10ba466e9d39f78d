"""Executive alert detectors.

Detectors read every normalized line (no user filter), take the year and
week from the as-of argument and drop the excluded markets themselves. The
year-to-date window of a year is its lines with delivery_week <= W.
Thresholds are tested on exact decimals where both sides are sums.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargobloom.functions.growth import pct_change
from cargobloom.operators.commercial import amount, in_year, top_n_share
from cargobloom.operators.scope import market_filter
from cargobloom.schema import DEFAULT_EXCLUDED_MARKETS

Markets = Sequence[str]


def alert_grain(lines: DataFrame) -> DataFrame:
    """Lines reduced to FOB per shipment, which is all that the detectors read.

    They give the same alerts as on the lines, from a table a fraction of the size in which no customer
    has more rows than shipments.
    """
    keys = ("customer_name", "country", "delivery_year", "delivery_week", "shipment_id")
    return lines.groupBy(*keys).agg(F.sum("total_price").alias("total_price"))


def _ytd(years: Sequence[int], week: int) -> Column:
    return F.col("delivery_year").isin(list(years)) & (F.col("delivery_week") <= week)


def _sorted_join(c: Column) -> Column:
    return F.array_join(F.array_sort(F.collect_set(c)), ", ")


def alert_customer_decline(
    lines: DataFrame, year: int, week: int, threshold: float = 20.0, top_n: int = 20,
    critical: float = 50.0, excluded: Markets = DEFAULT_EXCLUDED_MARKETS,
) -> DataFrame:
    """Current top customers whose YTD FOB fell by `threshold` percent or more.

    The top list is taken first, by current FOB, so a customer who stopped
    buying never alerts.
    """
    per = (
        lines.where(market_filter(excluded) & _ytd((year, year - 1), week)
                    & F.col("customer_name").isNotNull())
        .groupBy("customer_name")
        .agg(
            amount(F.sum(in_year(year, "total_price"))).alias("fob_cur"),
            amount(F.sum(in_year(year - 1, "total_price"))).alias("fob_prev"),
            F.count(in_year(year, F.lit(1))).alias("_n_cur"),
            _sorted_join(in_year(year, "country")).alias("countries"),
        )
        .where(F.col("_n_cur") > 0)
    )
    top = per.orderBy(F.desc("fob_cur"), F.asc("customer_name")).limit(top_n)
    drop = F.col("fob_cur") - F.col("fob_prev")
    t = F.lit(threshold).cast("decimal(10,4)")
    c = F.lit(critical).cast("decimal(10,4)")
    return top.where((F.col("fob_prev") > 0) & (drop * 100 <= -t * F.col("fob_prev"))).select(
        F.col("customer_name").alias("customer"),
        "countries", "fob_cur", "fob_prev",
        pct_change(F.col("fob_cur"), F.col("fob_prev")).alias("change_pct"),
        (F.col("fob_prev") - F.col("fob_cur")).cast("decimal(28,4)").alias("gap"),
        F.when(drop * 100 <= -c * F.col("fob_prev"), "critical").otherwise("warning").alias("severity"),
    )


def alert_behind_target(
    lines: DataFrame, targets: DataFrame, year: int, week: int, tolerance: float = 0.9,
    critical: float = 0.7, excluded: Markets = DEFAULT_EXCLUDED_MARKETS,
) -> DataFrame:
    """Markets whose YTD FOB is below `tolerance` of the linear pace to a full-year target.

    The target grows the full prior year (every week) by the percentage and is
    prorated by week/52. Nothing fires when no market has YTD lines at all.
    """
    has_ytd = lines.where(_ytd((year,), week)).exists()
    per = (
        lines.where(market_filter(excluded) & F.col("delivery_year").isin(year, year - 1))
        .groupBy("country")
        .agg(
            amount(F.sum(F.when((F.col("delivery_year") == year) & (F.col("delivery_week") <= week),
                                F.col("total_price")))).alias("fob_cur"),
            amount(F.sum(in_year(year - 1, "total_price"))).alias("prev_full"),
        )
    )
    tg = targets.where(F.col("target_pct") != 0).select("country", "target_pct")
    full = F.col("prev_full").cast("double") * (1.0 + F.col("target_pct") / 100.0)
    joined = (
        tg.join(per, "country", "left")
        .withColumn("fob_cur", amount("fob_cur"))
        .withColumn("prev_full", amount("prev_full"))
        .withColumn("full_year_target", full)
        .withColumn("required_by_now", F.col("full_year_target") * week / 52.0)
        .withColumn("pace_ratio", F.try_divide(F.col("fob_cur").cast("double"), F.col("required_by_now")))
    )
    return joined.where(
        has_ytd & (F.col("prev_full") > 0) & (F.col("required_by_now") > 0) & (F.col("pace_ratio") < tolerance)
    ).select(
        "country", "target_pct", "full_year_target", "required_by_now", "fob_cur",
        (F.try_divide(F.col("fob_cur").cast("double"), F.col("full_year_target")) * 100.0).alias("pct_done"),
        "pace_ratio",
        (F.col("required_by_now") - F.col("fob_cur").cast("double")).alias("gap"),
        F.when(F.col("pace_ratio") < critical, "critical").otherwise("warning").alias("severity"),
    )


def alert_missing_week(
    lines: DataFrame, year: int, week: int, excluded: Markets = DEFAULT_EXCLUDED_MARKETS
) -> DataFrame:
    """Markets with no line in the as-of week that shipped in that week one or two years before.

    The latest qualifying year is reported. Any line, even a zero-value one,
    counts as present.
    """
    per = (
        lines.where(market_filter(excluded) & (F.col("delivery_week") == week)
                    & F.col("delivery_year").isin(year, year - 1, year - 2))
        .groupBy("country", "delivery_year", "shipment_id")
        .agg(F.sum("total_price").alias("fob"))
        .groupBy("country")
        .agg(
            F.count(in_year(year, F.lit(1))).alias("_now"),
            amount(F.sum(in_year(year - 1, "fob"))).alias("_fob1"),
            F.count(in_year(year - 1, F.lit(1))).alias("_ships1"),
            amount(F.sum(in_year(year - 2, "fob"))).alias("_fob2"),
            F.count(in_year(year - 2, F.lit(1))).alias("_ships2"),
        )
    )
    first = F.col("_fob1") > 0
    second = F.col("_fob2") > 0
    return per.where((F.col("_now") == 0) & (first | second)).select(
        "country",
        F.when(first, year - 1).otherwise(year - 2).cast("int").alias("year_referenced"),
        F.when(first, F.col("_fob1")).otherwise(F.col("_fob2")).alias("prev_fob"),
        F.when(first, F.col("_ships1")).otherwise(F.col("_ships2")).cast("bigint").alias("prev_ships"),
        F.lit(week).cast("int").alias("iso_week"),
    )


def alert_new_no_repeat(
    lines: DataFrame, year: int, week: int, weeks_window: int = 8, quiet_weeks: int = 2,
    excluded: Markets = DEFAULT_EXCLUDED_MARKETS,
) -> DataFrame:
    """Recent first-time customers with a single active week and no reorder since.

    New means no line before `year` in any market, excluded ones included.
    Fires when the YTD lines span one week, at least max(1, W - window) and at
    most W - quiet_weeks. One aggregate finds both, so lines are never joined by customer.
    """
    counts = market_filter(excluded) & _ytd((year,), week)
    recent = lambda column: F.when(counts, F.col(column))
    per = (
        lines.where(F.col("customer_name").isNotNull() & ((F.col("delivery_year") < year) | counts))
        .groupBy("customer_name")
        .agg(
            F.min("delivery_year").alias("first_year"),
            F.min(recent("delivery_week")).alias("first_week"),
            F.max(recent("delivery_week")).alias("last_week"),
            amount(F.sum(recent("total_price"))).alias("fob"),
            _sorted_join(recent("country")).alias("countries"),
        )
        .where(F.col("first_year") == year)
    )
    lower = max(1, week - weeks_window)
    return per.where(
        (F.col("first_week") == F.col("last_week"))
        & (F.col("first_week") >= lower)
        & (F.lit(week) - F.col("last_week") >= quiet_weeks)
    ).select(
        F.col("customer_name").alias("customer"),
        F.col("first_week").cast("int"), F.col("last_week").cast("int"),
        (F.lit(week) - F.col("last_week")).cast("int").alias("weeks_since_last"),
        "fob", "countries",
    )


def alert_concentration(
    lines: DataFrame, year: int, week: int, top_n: int = 5, delta_pp: float = 5.0,
    excluded: Markets = DEFAULT_EXCLUDED_MARKETS,
) -> DataFrame:
    """One row when the top customers' share of YTD FOB rose by `delta_pp` points or more."""
    shares = top_n_share(
        lines.where(market_filter(excluded) & _ytd((year, year - 1), week)), top_n
    )
    both = shares.agg(
        F.max(in_year(year, "share_pct")).alias("current_share"),
        F.max(in_year(year - 1, "share_pct")).alias("previous_share"),
        F.first(in_year(year, "top_customers"), ignorenulls=True).alias("top_customers"),
    )
    return both.where(
        F.col("current_share").isNotNull() & F.col("previous_share").isNotNull()
    ).select(
        "current_share", "previous_share",
        (F.col("current_share") - F.col("previous_share")).alias("delta_pp"),
        "top_customers",
        F.lit(year).cast("int").alias("year_cur"),
        F.lit(year - 1).cast("int").alias("year_prev"),
        F.lit(top_n).cast("int").alias("top_n"),
    ).where(F.col("delta_pp") >= delta_pp)


def alert_feed(
    lines: DataFrame, targets: DataFrame, year: int, week: int,
    excluded: Markets = DEFAULT_EXCLUDED_MARKETS,
) -> DataFrame:
    """All five detectors for one as-of week as one list with category and severity."""
    def part(seq: int, category: str, df: DataFrame, subject: Column, metric: str, severity: Column):
        return df.select(
            F.lit(seq).cast("int").alias("seq"), F.lit(category).alias("category"),
            severity.alias("severity"), subject.cast("string").alias("subject"),
            F.col(metric).cast("double").alias("metric"),
        )

    parts = [
        part(1, "customer_decline", alert_customer_decline(lines, year, week, excluded=excluded),
             F.col("customer"), "change_pct", F.col("severity")),
        part(2, "behind_target", alert_behind_target(lines, targets, year, week, excluded=excluded),
             F.col("country"), "pace_ratio", F.col("severity")),
        part(3, "missing_week", alert_missing_week(lines, year, week, excluded=excluded),
             F.col("country"), "prev_fob", F.lit("info")),
        part(4, "new_no_repeat", alert_new_no_repeat(lines, year, week, excluded=excluded),
             F.col("customer"), "fob", F.lit("warning")),
        part(5, "concentration", alert_concentration(lines, year, week, excluded=excluded),
             F.array_join("top_customers", ", "), "delta_pp", F.lit("warning")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


ALERT_CATEGORIES = ("customer_decline", "behind_target", "missing_week", "new_no_repeat", "concentration")


def alert_summary(feed: DataFrame) -> DataFrame:
    """Alert count per detector, the total, and the concentration status with its delta."""
    conc = F.col("category") == "concentration"
    return feed.agg(
        *[F.count_if(F.col("category") == c).cast("bigint").alias(c) for c in ALERT_CATEGORIES],
        F.count(F.lit(1)).cast("bigint").alias("total"),
        F.when(F.count_if(conc) > 0, "RISE").otherwise("OK").alias("concentration_status"),
        F.max(F.when(conc, F.col("metric"))).alias("concentration_delta"),
    )


def alert_changes(before: DataFrame, now: DataFrame) -> DataFrame:
    """What changed between two alert feeds: each alert as new, ongoing or resolved.

    Alerts pair by category and subject. The concentration alert names the largest customers, who may change while it lasts; as a
    feed has one at most, it pairs by category alone, under the subject it has now.
    """
    def side(feed: DataFrame, name: str) -> DataFrame:
        key = F.when(F.col("category") != "concentration", F.col("subject")).otherwise("")
        return feed.select("category", key.alias("key"), *[F.col(c).alias(f"{c}_{name}") for c in ("subject", "severity", "metric")])

    change = F.when(F.col("subject_before").isNull(), "new").when(F.col("subject_now").isNull(), "resolved").otherwise("ongoing")
    return side(before, "before").join(side(now, "now"), ["category", "key"], "full").select(
        "category", F.coalesce("subject_now", "subject_before").alias("subject"), change.alias("change"),
        "severity_before", "severity_now", "metric_before", "metric_now",
    )
