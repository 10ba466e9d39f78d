"""Entry-point jobs that build a family of reports and write them as tables.

Commercial: every year-over-year, target, customer, product and seasonality
report for one scope. Logistics: horizon, history and future views for one
as-of week, with their line extracts. Alerts: the feed and its summary.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargobloom.operators import alerts, commercial, customers, logistics, products, seasonality, shipments, targets
from cargobloom.operators.scope import Scope, commercial_scope, crop_lines
from cargobloom.schema import DEFAULT_EXCLUDED_MARKETS
from cargobloom.session import materialize
from cargobloom.sources.order_lines import with_shipment_id
from cargobloom.sources.outputs import read_output, write_outputs


def _digest(values) -> str:
    return hashlib.sha1("\x1f".join(sorted(values)).encode()).hexdigest()[:12]


def commercial_scope_key(scope: Scope, crops: tuple[str, ...] = (), target_store: str = "") -> str:
    """A stable folder-safe key of the parameters of a commercial report."""
    years = "-".join(str(y) for y in sorted(scope.years))
    mode = "ytd" if scope.ytd else "full"
    parts = [f"y{years}", f"w{scope.week}", mode]
    if scope.customers:
        parts.append(f"c{_digest(scope.customers)}")
    if scope.countries:
        parts.append(f"m{_digest(scope.countries)}")
    if crops:
        parts.append(f"p{_digest(crops)}")
    if tuple(scope.excluded) != DEFAULT_EXCLUDED_MARKETS:
        parts.append(f"x{_digest(scope.excluded)}")
    if target_store:
        parts.append(f"t{_digest([target_store])}")
    return "_".join(parts)


# The grain every commercial report can be computed from: a shipment's lines per crop.
COMMERCIAL_GRAIN = (
    "customer_name", "country", "crop_name", "delivery_year", "delivery_week",
    "supply_source_name", "iata_code",
)


def commercial_grain(lines: DataFrame) -> DataFrame:
    """Lines reduced to FOB and units per shipment and crop, written once.

    The commercial reports only sum FOB and units and count distinct
    shipments, customers, countries and weeks, all of which this grain keeps
    exactly; it carries the line columns they read under the same names. So
    a report set scans the lines once and its outputs read a table a
    fraction of their size. Any scope can be cut from it. The shipment id follows
    from the other columns, so it is added after the aggregation, when reading.
    """
    return with_shipment_id(materialize(
        lines.groupBy(*COMMERCIAL_GRAIN).agg(F.sum("total_price").alias("total_price"), F.sum("total_quantity").alias("total_quantity")),
        "commercial-grain",
    ))


def commercial_reports(
    lines: DataFrame, resolved_targets: DataFrame, scope: Scope, crops: tuple[str, ...] = ()
) -> dict[str, DataFrame]:
    """All commercial reports of one scope, by name, from lines or their `commercial_grain`.

    `crops` limits the product trends only; empty means all.
    """
    y, w = scope.current_year, scope.week
    sc = commercial_scope(lines, scope)
    status = commercial.country_status(sc, y)
    base = targets.target_base(sc, y)
    attain = targets.target_attainment(base, resolved_targets, w, scope.ytd)
    pareto = customers.customer_pareto_detail(sc, y)
    new_lines = customers.new_customer_lines(sc, y)
    trend = products.product_trend(crop_lines(sc, crops), scope.years, y)
    return {
        "yoy_kpis": commercial.yoy_kpis(sc, y),
        "weekly_trend": commercial.weekly_trend(sc),
        "country_year_totals": commercial.country_year_totals(sc, y),
        "country_status": status,
        "customer_country_status": commercial.customer_country_status(sc, y),
        "growth_focus": commercial.growth_focus(status),
        "top_customers_per_country": commercial.top_customers_per_country(sc, y),
        "target_attainment": attain,
        "target_summary": targets.target_summary(attain),
        "cumulative_pace": targets.cumulative_pace(sc, attain, y, w, scope.ytd),
        "customer_pareto": pareto.drop("running_fob", "total_fob"),
        "pareto_count": customers.pareto_count(pareto),
        "top_customers": customers.top_customers(sc, y),
        "top_movers": customers.top_movers(sc, y),
        "weekly_run_rate": commercial.weekly_run_rate(sc, y),
        "new_customer_summary": customers.new_customer_summary(new_lines),
        "new_customer_trajectory": customers.new_customer_trajectory(new_lines),
        "product_trend": trend,
        "product_trend_summary": products.product_trend_summary(trend),
        "seasonality_matrix": seasonality.seasonality_matrix(sc, y),
        "seasonality_shift": seasonality.seasonality_shift(sc, y),
        "strongest_weeks": seasonality.strongest_weeks(sc, y),
    }


def write_commercial_report(
    spark: SparkSession, lines: DataFrame, resolved_targets: DataFrame, scope: Scope, root: str, crops: tuple[str, ...] = (),
    target_store: str = "",
) -> DataFrame:
    """Write every commercial report of the scope; returns (output, rows).

    `target_store` names the store that the targets come from, so that reports with other targets are kept apart.
    """
    grain = commercial_grain(commercial_scope(lines, scope))
    return write_outputs(spark, commercial_reports(grain, resolved_targets, scope, crops), root, commercial_scope_key(scope, crops, target_store))


def logistics_reports(lines: DataFrame, year: int, week: int) -> dict[str, DataFrame]:
    """All logistics views and line extracts of one as-of week, by name.

    The views are computed from shipment grains of the horizon, history and
    future lines (each aggregated once and written); the line
    extracts are written from the lines themselves.
    """
    horizon = logistics.horizon_lines(lines, year, week)
    history = logistics.history_lines(lines, year, week)
    future = logistics.future_lines(lines, year, week)
    def written(grain: DataFrame, label: str) -> DataFrame:
        return with_shipment_id(materialize(grain.drop("shipment_id"), label))

    h_grain = written(shipments.shipment_grain(horizon, ("week_offset",)), "horizon-grain")
    p_grain = written(shipments.shipment_grain(history), "history-grain")
    f_grain = written(shipments.shipment_grain(future), "future-grain")
    out = {
        "horizon_kpis": logistics.horizon_kpis(h_grain),
        "horizon_weekly_breakdown": logistics.horizon_weekly_breakdown(h_grain, year, week),
        "destination_breakdown": logistics.destination_breakdown(h_grain),
    }
    offsets = [d for d, _ in logistics.HORIZON_STAGES]
    for d in offsets:
        out[f"drilldown_w{d:+d}".replace("+0", "0")] = logistics.destination_drilldown(
            h_grain.where(F.col("week_offset") == d)
        )
    out["history_kpis"] = logistics.history_kpis(p_grain)
    for y in (year, year - 1):
        out[f"history_{y}"] = logistics.history_drilldown(p_grain.where(F.col("delivery_year") == y))
    out["future_kpis"] = logistics.future_kpis(f_grain)
    out["future_drilldown"] = logistics.future_drilldown(f_grain)
    for d in offsets:
        out[f"lines_w{d:+d}".replace("+0", "0")] = horizon.where(F.col("week_offset") == d)
    for y in (year, year - 1):
        out[f"lines_history_{y}"] = history.where(F.col("delivery_year") == y)
    out["lines_future"] = future
    return out


def write_logistics_report(spark: SparkSession, lines: DataFrame, year: int, week: int, root: str) -> DataFrame:
    """Write every logistics view of the as-of week; returns (output, rows)."""
    return write_outputs(spark, logistics_reports(lines, year, week), root, f"asof={year}-W{week:02d}")


def write_alert_feed(
    spark: SparkSession, lines: DataFrame, resolved_targets: DataFrame, year: int, week: int, root: str,
    excluded=DEFAULT_EXCLUDED_MARKETS, count_rows: bool = True,
) -> DataFrame:
    """Write the alert feed and its summary for one as-of week; returns (output, rows).

    The feed (one row per alert, so small) is written once and both
    tables are written from it, so the detectors run once.
    """
    feed = materialize(alerts.alert_feed(lines, resolved_targets, year, week, excluded=excluded), "alert-feed")
    return write_outputs(
        spark, {"alert_feed": feed, "alert_summary": alerts.alert_summary(feed)}, root,
        f"asof={year}-W{week:02d}", count_rows=count_rows,
    )


def export_extracts(
    spark: SparkSession, extracts: dict[str, DataFrame], root: str, scope: str, fmt: str = "parquet"
) -> DataFrame:
    """Write table extracts and report (extract, rows, fob) read back from what was written.

    fob is the sum of total_price, or of fob_cur for an extract without line prices.
    """
    write_outputs(spark, extracts, root, scope, fmt)
    out = None
    for name in extracts:
        back = read_output(spark, root, name, scope, fmt)
        money = "total_price" if "total_price" in back.columns else "fob_cur"
        row = back.agg(
            F.lit(name).alias("extract"),
            F.count(F.lit(1)).cast("bigint").alias("rows"),
            F.coalesce(F.sum(money), F.lit(0)).cast("decimal(28,4)").alias("fob"),
        )
        out = row if out is None else out.unionByName(row)
    return out
