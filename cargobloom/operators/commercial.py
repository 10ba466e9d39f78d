"""Year-over-year commercial reports over the commercial scope.

Distinct shipment counts are computed on shipment-level partial aggregates:
a shipment id fixes its year and country, so lines are first reduced to
(group, year, shipment) rows and shipments become a plain conditional count.
That keeps one shuffle of reduced rows per report and avoids the row
expansion Spark needs for several distinct aggregates.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargobloom.functions.growth import growth_status, pct_change
from cargobloom.operators.shipments import complete_key
from cargobloom.schema import SHIPMENT_KEYS, SUM_AMOUNT


def amount(c: Column | str) -> Column:
    """A sum as decimal(28,4), 0 when there were no rows."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c, F.lit(0)).cast(SUM_AMOUNT)


def in_year(year: int, value: Column | str) -> Column:
    value = F.col(value) if isinstance(value, str) else value
    return F.when(F.col("delivery_year") == year, value)


def yoy_kpis(scoped: DataFrame, year: int) -> DataFrame:
    """One-row headline for `year` against the year before."""
    prev = year - 1
    keys = (
        scoped.where(F.col("delivery_year").isin(year, prev))
        .groupBy(*SHIPMENT_KEYS)
        .agg(F.sum("total_price").alias("fob"), F.sum("total_quantity").alias("units"))
        .withColumn("complete", complete_key())
    )
    tot = keys.agg(
        F.count_if((F.col("delivery_year") == year) & F.col("complete")).alias("ships_cur"),
        F.count_if((F.col("delivery_year") == prev) & F.col("complete")).alias("ships_prev"),
        F.sum(in_year(year, "fob")).alias("fob_cur"),
        F.sum(in_year(prev, "fob")).alias("fob_prev"),
        F.sum(in_year(year, "units")).alias("units_cur"),
        F.sum(in_year(prev, "units")).alias("units_prev"),
        F.count_distinct(in_year(year, "customer_name")).alias("customers_cur"),
    )
    return tot.select(
        F.col("ships_cur").cast("bigint"),
        F.col("ships_prev").cast("bigint"),
        pct_change(F.col("ships_cur"), F.col("ships_prev")).alias("ships_pct"),
        amount("fob_cur").alias("fob_cur"),
        amount("fob_prev").alias("fob_prev"),
        pct_change(amount("fob_cur"), amount("fob_prev")).alias("fob_pct"),
        amount("units_cur").alias("units_cur"),
        amount("units_prev").alias("units_prev"),
        pct_change(amount("units_cur"), amount("units_prev")).alias("units_pct"),
        F.col("customers_cur").cast("bigint"),
    )


def weekly_trend(scoped: DataFrame) -> DataFrame:
    """FOB per (year, week); null weeks out, gaps not filled."""
    return (
        scoped.where(F.col("delivery_week").isNotNull())
        .groupBy("delivery_year", "delivery_week")
        .agg(amount(F.sum("total_price")).alias("fob"))
    )


def _per_shipment(scoped: DataFrame, group: Sequence[str]) -> DataFrame:
    """Lines reduced to (group, year, shipment_id) with FOB and units."""
    return scoped.groupBy(*group, "delivery_year", "shipment_id").agg(
        F.sum("total_price").alias("fob"), F.sum("total_quantity").alias("units")
    )


def country_year_totals(scoped: DataFrame, year: int) -> DataFrame:
    """FOB and shipments per (country, year), with the country's 0-based rank by `year` FOB.

    The rank is a window over one row per country: the number of countries is
    bounded by the airport table, so that window never grows with the data.
    """
    per = (
        _per_shipment(scoped, ["country"])
        .groupBy("country", "delivery_year")
        .agg(F.sum("fob").alias("fob"), F.count(F.lit(1)).alias("ships"))
    )
    ranked = (
        per.where(F.col("delivery_year") == year)
        .select(
            "country",
            (F.row_number().over(Window.orderBy(F.desc("fob"), F.asc("country"))) - 1).alias("rank0"),
        )
    )
    return per.join(ranked, "country", "left").select(
        "country",
        "delivery_year",
        amount("fob").alias("fob"),
        F.col("ships").cast("bigint"),
        F.coalesce("rank0", F.lit(999)).cast("int").alias("sort_key"),
    )


def year_pivot(scoped: DataFrame, years: Sequence[int], key: str = "country") -> DataFrame:
    """`key` by year FOB matrix with one fob_<year> column per selected year, zeros where empty."""
    years = sorted(years)
    piv = scoped.groupBy(key).pivot("delivery_year", years).agg(F.sum("total_price"))
    return piv.select(key, *[amount(F.col(str(y))).alias(f"fob_{y}") for y in years])


def _status_columns() -> list[Column]:
    return [
        pct_change(F.col("fob_cur"), F.col("fob_prev")).alias("pct_vs_prev"),
        pct_change(F.col("fob_cur"), F.col("fob_prev2")).alias("pct_vs_prev2"),
    ]


def country_status(scoped: DataFrame, year: int) -> DataFrame:
    """Per market: shipments and FOB for three years, changes against the two years before,
    and the growth status against the year before."""
    per = _per_shipment(scoped, ["country"])
    agg = per.groupBy("country").agg(
        *[F.count(in_year(y, F.lit(1))).alias(f"ships_{s}") for y, s in
          ((year, "cur"), (year - 1, "prev"), (year - 2, "prev2"))],
        *[amount(F.sum(in_year(y, "fob"))).alias(f"fob_{s}") for y, s in
          ((year, "cur"), (year - 1, "prev"), (year - 2, "prev2"))],
    )
    out = agg.select(
        "country",
        F.col("ships_cur").cast("bigint"),
        F.col("ships_prev").cast("bigint"),
        F.col("ships_prev2").cast("bigint"),
        "fob_cur", "fob_prev", "fob_prev2",
        *_status_columns(),
    )
    return out.withColumn("status", growth_status(F.col("pct_vs_prev"), F.col("fob_cur")))


def country_panel_totals(scoped: DataFrame, year: int) -> DataFrame:
    """Per country with any scoped line: `year` shipments and FOB over lines naming a customer."""
    named = F.col("customer_name").isNotNull()
    per = scoped.groupBy("country", "delivery_year", "shipment_id").agg(
        F.sum(F.when(named, F.col("total_price"))).alias("fob"),
        F.max(named).alias("named"),
    )
    cur = (F.col("delivery_year") == year) & F.col("named")
    return per.groupBy("country").agg(
        F.count_if(cur).cast("bigint").alias("ships"),
        amount(F.sum(F.when(cur, F.col("fob")))).alias("fob"),
    )


def customer_country_status(scoped: DataFrame, year: int) -> DataFrame:
    """Per market and customer: FOB for three years, changes, shipments, units and status."""
    per = _per_shipment(scoped.where(F.col("customer_name").isNotNull()), ["country", "customer_name"])
    agg = per.groupBy("country", "customer_name").agg(
        amount(F.sum(in_year(year, "fob"))).alias("fob_cur"),
        amount(F.sum(in_year(year - 1, "fob"))).alias("fob_prev"),
        amount(F.sum(in_year(year - 2, "fob"))).alias("fob_prev2"),
        F.count(in_year(year, F.lit(1))).cast("bigint").alias("ships_cur"),
        F.count(in_year(year - 1, F.lit(1))).cast("bigint").alias("ships_prev"),
        amount(F.sum(in_year(year, "units"))).alias("units_cur"),
    )
    out = agg.select(
        "country", "customer_name", "fob_cur", "fob_prev", "fob_prev2",
        *_status_columns(), "ships_cur", "ships_prev", "units_cur",
    )
    return out.withColumn("status", growth_status(F.col("pct_vs_prev"), F.col("fob_cur")))


# Focus buckets of the growth statuses; "Stable" markets get no bucket.
FOCUS_BUCKETS = {
    "Declining": "Needs attention",
    "At risk": "Needs attention",
    "Lost": "Needs attention",
    "Growing": "Growing markets",
    "Strong growth": "Growing markets",
    "New": "New markets",
}


def growth_focus(status: DataFrame) -> DataFrame:
    """Markets sorted into focus buckets by growth status."""
    bucket = None
    for st, b in FOCUS_BUCKETS.items():
        cond = F.col("status") == st
        bucket = F.when(cond, b) if bucket is None else bucket.when(cond, b)
    return status.select("country", bucket.alias("bucket"), "status", "pct_vs_prev").where(
        F.col("bucket").isNotNull()
    )


def customer_year_fob(scoped: DataFrame, year: int, group: Sequence[str] = ()) -> DataFrame:
    """FOB per (group, customer) over `year` lines that name a customer."""
    return (
        scoped.where((F.col("delivery_year") == year) & F.col("customer_name").isNotNull())
        .groupBy(*group, "customer_name")
        .agg(amount(F.sum("total_price")).alias("fob"))
    )


def top_customers_per_country(scoped: DataFrame, year: int, n: int = 12) -> DataFrame:
    """The n largest `year` customers of each market.

    The rank filter on a row_number lets Spark apply a per-partition group
    limit before the shuffle, so a market with many customers ships only its
    local top n from each task.
    """
    w = Window.partitionBy("country").orderBy(F.desc("fob"), F.asc("customer_name"))
    return (
        customer_year_fob(scoped, year, ["country"])
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("country", "customer_name", "fob", F.col("rank").cast("int"))
    )


def period_compare(scoped: DataFrame, year: int, key: str = "customer_name") -> DataFrame:
    """`year` and prior-year FOB per key, a missing side read as 0."""
    return (
        scoped.where(F.col("delivery_year").isin(year, year - 1) & F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            amount(F.sum(in_year(year, "total_price"))).alias("fob_cur"),
            amount(F.sum(in_year(year - 1, "total_price"))).alias("fob_prev"),
        )
    )


def weekly_run_rate(scoped: DataFrame, year: int) -> DataFrame:
    """Week-by-week `year` FOB against the same week of the year before.

    No rows when the scope has no line of the year before (an EXISTS subquery,
    evaluated once, not a driver-side check).
    """
    has_prev = scoped.where(F.col("delivery_year") == year - 1).exists()
    return (
        scoped.where(F.col("delivery_year").isin(year, year - 1) & F.col("delivery_week").isNotNull())
        .where(has_prev)
        .groupBy("delivery_week")
        .agg(
            amount(F.sum(in_year(year, "total_price"))).alias("fob_cur"),
            amount(F.sum(in_year(year - 1, "total_price"))).alias("fob_prev"),
        )
        .withColumn("diff", (F.col("fob_cur") - F.col("fob_prev")).cast(SUM_AMOUNT))
    )


def top_n_share(lines: DataFrame, n: int = 5) -> DataFrame:
    """Per year: FOB share of the n largest customers and their names in rank order.

    The total counts lines without a customer; no row for a year whose total is not positive.
    """
    dated = lines.where(F.col("delivery_year").isNotNull())
    totals = dated.groupBy("delivery_year").agg(F.sum("total_price").alias("total"))
    cust = (
        dated.where(F.col("customer_name").isNotNull())
        .groupBy("delivery_year", "customer_name")
        .agg(F.sum("total_price").alias("fob"))
    )
    w = Window.partitionBy("delivery_year").orderBy(F.desc("fob"), F.asc("customer_name"))
    top = (
        cust.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .groupBy("delivery_year")
        .agg(
            F.sum("fob").alias("top_fob"),
            F.array_sort(F.collect_list(F.struct("rank", "customer_name"))).alias("ranked"),
        )
    )
    return (
        totals.where(F.col("total") > 0)
        .join(top, "delivery_year", "left")
        .select(
            "delivery_year",
            (F.coalesce("top_fob", F.lit(0)).cast("double") / F.col("total").cast("double") * 100.0)
            .alias("share_pct"),
            F.coalesce(
                F.transform("ranked", lambda r: r["customer_name"]),
                F.array().cast("array<string>"),
            ).alias("top_customers"),
        )
    )
