"""Packaged jobs: one function per report, taking (spark, data folder).

Each reads the raw tables of the folder and runs one operator, with the
standard settings (`cargobloom.plans.settings`) unless others are given. Order lines are normalized
once, as their uploads arrive, into a Parquet table partitioned by
delivery_year (`cargobloom.plans.warehouse`); every report reads that table, so
Catalyst prunes partitions and pushes its filters and columns into the scan.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargobloom.functions.isoweek import shift_week
from cargobloom.operators import alerts, backfill, calendar, commercial, customers, logistics, products
from cargobloom.operators import customer_names, drivers, restatement
from cargobloom.operators import scope as scope_ops
from cargobloom.operators import seasonality, shipments, targets
from cargobloom.plans import reports
from cargobloom.plans.settings import PLANNED_TARGETS, REPORT_RUNS, REQUESTS, SAVED_TARGETS, ReportSettings
from cargobloom.plans.settings import STANDARD as S
from cargobloom.plans.warehouse import lines_with_periods, normalized_lines
from cargobloom.session import checkpoint_root, materialize
from cargobloom.sources import order_lines as ol
from cargobloom.sources import targets as target_store
from cargobloom.sources import cell_checks, uploads, waybills
from cargobloom.sources.files import source_version, table_files
from cargobloom.sources.outputs import committed_runs, new_run_id, read_output, write_outputs
from cargobloom.sources.tables import Tables
from cargobloom.sources.targets import load_targets as _load_targets
from cargobloom.streaming import order_lines as streaming


def lines(spark: SparkSession, folder: str) -> DataFrame:
    """Normalized order lines of the folder's raw tables (stored as uploads arrive)."""
    return normalized_lines(spark, folder)


def scoped(spark: SparkSession, folder: str, s: ReportSettings = S) -> DataFrame:
    """Lines inside the standard commercial scope."""
    return scope_ops.commercial_scope(lines(spark, folder), s.scope())


def _grain(spark, folder, s):
    """The scope reduced to shipments and crops and written once, for reports that read it several times."""
    return reports.commercial_grain(scoped(spark, folder, s))


# Sources and normalization

def load_order_lines(spark, folder, s=S):
    return lines(spark, folder)


def validate_upload_headers(spark, folder, s=S):
    return uploads.validate_upload_headers(Tables(spark, folder).upload_files)


def coerce_order_values(spark, folder, s=S):
    return ol.coerce_order_values(Tables(spark, folder).order_lines)


def quarantined_order_lines(spark, folder, s=S):
    """Raw lines of uploads that miss a required column, with the missing column names."""
    t = Tables(spark, folder)
    return ol.quarantined_lines(t.order_lines, t.upload_files)


def unusable_cells(spark, folder, s=S):
    """Cells of current workbooks that reports read as zero, null or Unknown."""
    t = Tables(spark, folder)
    return cell_checks.unusable_cells(t.order_lines, t.upload_files, t.airports)


def waybill_repair(spark, folder, s=S):
    """Write the order lines with missing facts filled from their waybill as a table, and return it."""
    repaired = waybills.repair_lines(lines(spark, folder))
    path = f"{_root(spark, 'repaired')}/{new_run_id()}"
    ol.write_order_lines(repaired, path)
    return spark.read.schema(repaired.schema).parquet(path).select(repaired.columns)


def customer_directory(spark, folder, s=S):
    """Every spelling of a customer name with the customer it stands for."""
    return customer_names.customer_directory(lines(spark, folder))


def lapsed_customers(spark, folder, s=S):
    """Customers who have stayed away longer than ever before, as of the logistics week."""
    return customer_names.lapsed_customers(lines(spark, folder), s.logistics_year, s.logistics_week)


def customer_retention(spark, folder, s=S):
    """Customers won per year who still order, quarter by quarter, as of the logistics week."""
    return customer_names.customer_retention(lines(spark, folder), s.logistics_year, s.logistics_week)


def fob_change_drivers(spark, folder, s=S):
    """Each market's change on last year, split into price, volume, mix and range."""
    return drivers.fob_change_drivers(scoped(spark, folder, s), s.year)


def dataset_profile(spark, folder, s=S):
    t = Tables(spark, folder)
    return uploads.dataset_profile(t.order_lines, t.upload_files)


def _last_upload(spark, folder):
    """Time of the last upload; without any, no line counts at any time."""
    return Tables(spark, folder).upload_files.agg(F.max("uploaded_at")).first()[0] or dt.datetime(1970, 1, 1)


def week_restatement(spark, folder, s=S):
    """FOB per delivery week and market, as known when the week ended and as known now."""
    return restatement.week_restatement(lines_with_periods(spark, folder), _last_upload(spark, folder))


def booking_pace(spark, folder, s=S):
    """Orders for the weeks ahead per market, beside last year's at the same date."""
    return restatement.booking_pace(lines_with_periods(spark, folder), _last_upload(spark, folder))


def airport_country(spark, folder, s=S):
    t = Tables(spark, folder)
    return ol.airport_country(t.order_lines, t.airports, t.country_flags)


def shipment_ids(spark, folder, s=S):
    return shipments.shipment_ids(lines(spark, folder))


def shipment_summary(spark, folder, s=S):
    return shipments.shipment_summary(lines(spark, folder))


def shipment_count(spark, folder, s=S):
    return shipments.shipment_count(lines(spark, folder))


def iso_week_calendar(spark, folder, s=S):
    return calendar.iso_week_calendar(lines(spark, folder))


def shift_iso_week(spark, folder, s=S):
    return calendar.shift_iso_week(lines(spark, folder))


def dimension_values(spark, folder, s=S):
    return calendar.dimension_values(lines(spark, folder), s.excluded)


# Filters

def week_lines(spark, folder, s=S):
    return scope_ops.week_lines(lines(spark, folder), s.alert_year, s.alert_week)


def ytd_lines(spark, folder, s=S):
    return scope_ops.ytd_lines(lines(spark, folder), s.alert_year, s.alert_week)


def origin_customer_lines(spark, folder, s=S):
    return scope_ops.origin_customer_lines(lines(spark, folder), s.origins, s.customers)


def exclude_markets(spark, folder, s=S):
    return scope_ops.exclude_markets(lines(spark, folder), s.excluded)


def commercial_scope(spark, folder, s=S):
    return scoped(spark, folder, s)


def crop_lines(spark, folder, s=S):
    return scope_ops.crop_lines(scoped(spark, folder, s), s.crops)


# Commercial

def yoy_kpis(spark, folder, s=S):
    return commercial.yoy_kpis(scoped(spark, folder, s), s.year)


def weekly_trend(spark, folder, s=S):
    return commercial.weekly_trend(scoped(spark, folder, s))


def country_year_totals(spark, folder, s=S):
    return commercial.country_year_totals(scoped(spark, folder, s), s.year)


def year_pivot(spark, folder, s=S):
    return commercial.year_pivot(scoped(spark, folder, s), s.commercial_years)


def country_status(spark, folder, s=S):
    return commercial.country_status(scoped(spark, folder, s), s.year)


def country_panel_totals(spark, folder, s=S):
    return commercial.country_panel_totals(scoped(spark, folder, s), s.year)


def customer_country_status(spark, folder, s=S):
    return commercial.customer_country_status(scoped(spark, folder, s), s.year)


def growth_focus(spark, folder, s=S):
    return commercial.growth_focus(country_status(spark, folder, s))


def top_customers_per_country(spark, folder, s=S):
    return commercial.top_customers_per_country(scoped(spark, folder, s), s.year)


def period_compare(spark, folder, s=S):
    return commercial.period_compare(scoped(spark, folder, s), s.year)


def weekly_run_rate(spark, folder, s=S):
    return commercial.weekly_run_rate(scoped(spark, folder, s), s.year)


def top_n_share(spark, folder, s=S):
    return commercial.top_n_share(scoped(spark, folder, s))


# Customers

def customer_pareto(spark, folder, s=S):
    return customers.customer_pareto(scoped(spark, folder, s), s.year)


def pareto_count(spark, folder, s=S):
    return customers.pareto_count(customers.customer_pareto_detail(scoped(spark, folder, s), s.year))


def top_customers(spark, folder, s=S):
    return customers.top_customers(scoped(spark, folder, s), s.year)


def top_movers(spark, folder, s=S):
    return customers.top_movers(scoped(spark, folder, s), s.year)


def new_customer_lines(spark, folder, s=S):
    return customers.new_customer_lines(scoped(spark, folder, s), s.year)


def new_customer_summary(spark, folder, s=S):
    return customers.new_customer_summary(customers.new_customer_lines(_grain(spark, folder, s), s.year))


def new_customer_trajectory(spark, folder, s=S):
    return customers.new_customer_trajectory(customers.new_customer_lines(_grain(spark, folder, s), s.year))


def top_member_lines(spark, folder, s=S):
    return customers.top_member_lines(scoped(spark, folder, s), "customer_name", 8, s.year)


# Targets

def _target_store(spark, folder, name):
    """Where targets saved under a name lie; each data folder has its own."""
    return f"{_root(spark, 'targets')}/{hashlib.sha1(folder.rstrip('/').encode()).hexdigest()}/{name}"


def _target_saves(spark, folder, s):
    """The folder's log of saved targets, followed by those of the chosen store."""
    log = Tables(spark, folder).target_saves
    return target_store.with_own_saves(log, _target_store(spark, folder, s.target_store)) if s.target_store else log


def load_targets(spark, folder, s=S):
    return _load_targets(_target_saves(spark, folder, s))


def _targets_for(spark, folder, s, markets, year):
    """Targets of the markets that have lines in `markets` in the year or the one before."""
    return targets.resolve_targets(markets, load_targets(spark, folder, s), Tables(spark, folder).target_presets, year, s.excluded)


def resolve_targets(spark, folder, s=S):
    return _targets_for(spark, folder, s, lines(spark, folder), s.year)


def target_base(spark, folder, s=S):
    return targets.target_base(scoped(spark, folder, s), s.year)


def target_attainment(spark, folder, s=S):
    return targets.target_attainment(
        target_base(spark, folder, s), resolve_targets(spark, folder, s), s.commercial_week, s.ytd
    )


def target_summary(spark, folder, s=S):
    return targets.target_summary(target_attainment(spark, folder, s))


def cumulative_pace(spark, folder, s=S):
    grain = _grain(spark, folder, s)
    attainment = targets.target_attainment(
        targets.target_base(grain, s.year), resolve_targets(spark, folder, s), s.commercial_week, s.ytd
    )
    return targets.cumulative_pace(grain, attainment, s.year, s.commercial_week, s.ytd)


# Products and seasonality

def product_trend(spark, folder, s=S):
    return products.product_trend(crop_lines(spark, folder, s), s.commercial_years, s.year)


def product_trend_summary(spark, folder, s=S):
    return products.product_trend_summary(product_trend(spark, folder, s))


def product_trend_view(spark, folder, s=S):
    return products.product_trend_view(product_trend(spark, folder, s), s.trend_show, s.trend_sort)


def seasonality_matrix(spark, folder, s=S):
    return seasonality.seasonality_matrix(scoped(spark, folder, s), s.year)


def seasonality_shift(spark, folder, s=S):
    return seasonality.seasonality_shift(_grain(spark, folder, s), s.year)


def strongest_weeks(spark, folder, s=S):
    return seasonality.strongest_weeks(scoped(spark, folder, s), s.year)


# Alerts

def _alert_targets(spark, folder, s=S):
    return _targets_for(spark, folder, s, lines(spark, folder), s.alert_year)


def _alert_inputs(spark, folder, s):
    """Shipments of all lines up to the alert year, written once for all detectors, and the year's targets."""
    known = lines(spark, folder).where(F.col("delivery_year") <= s.alert_year)
    grain = materialize(alerts.alert_grain(known), "alert-grain")
    return grain, _targets_for(spark, folder, s, grain, s.alert_year)


def alert_customer_decline(spark, folder, s=S):
    return alerts.alert_customer_decline(lines(spark, folder), s.alert_year, s.alert_week, excluded=s.excluded)


def alert_behind_target(spark, folder, s=S):
    return alerts.alert_behind_target(
        lines(spark, folder), _alert_targets(spark, folder, s), s.alert_year, s.alert_week, excluded=s.excluded
    )


def alert_missing_week(spark, folder, s=S):
    return alerts.alert_missing_week(lines(spark, folder), s.alert_year, s.alert_week, excluded=s.excluded)


def alert_new_no_repeat(spark, folder, s=S):
    return alerts.alert_new_no_repeat(lines(spark, folder), s.alert_year, s.alert_week, excluded=s.excluded)


def alert_concentration(spark, folder, s=S):
    return alerts.alert_concentration(lines(spark, folder), s.alert_year, s.alert_week, excluded=s.excluded)


def alert_feed(spark, folder, s=S):
    """Run the five detectors for one as-of week, write the feed and its summary as
    tables, and return the written feed."""
    root = _root(spark, "alerts")
    reports.write_alert_feed(
        spark, *_alert_inputs(spark, folder, s), s.alert_year, s.alert_week, root, excluded=s.excluded, count_rows=False,
    )
    return read_output(spark, root, "alert_feed", f"asof={s.alert_year}-W{s.alert_week:02d}")


def alert_summary(spark, folder, s=S):
    feed = alerts.alert_feed(*_alert_inputs(spark, folder, s), s.alert_year, s.alert_week, excluded=s.excluded)
    return alerts.alert_summary(feed)


def alert_changes(spark, folder, s=S):
    """Alerts of the as-of week against those of the week before: new, ongoing or resolved."""
    grain, of_year = _alert_inputs(spark, folder, s)
    year, week = shift_week(s.alert_year, s.alert_week, -1)
    before = alerts.alert_feed(grain, _targets_for(spark, folder, s, grain, year), year, week, excluded=s.excluded)
    return alerts.alert_changes(before, alerts.alert_feed(grain, of_year, s.alert_year, s.alert_week, excluded=s.excluded))


# Logistics

def _logistics_lines(spark, folder, s=S):
    return lines(spark, folder)


def horizon_lines(spark, folder, s=S):
    return logistics.horizon_lines(_logistics_lines(spark, folder, s), s.logistics_year, s.logistics_week)


def horizon_kpis(spark, folder, s=S):
    return logistics.horizon_kpis(horizon_lines(spark, folder, s))


def horizon_weekly_breakdown(spark, folder, s=S):
    return logistics.horizon_weekly_breakdown(horizon_lines(spark, folder, s), s.logistics_year, s.logistics_week)


def destination_breakdown(spark, folder, s=S):
    return logistics.destination_breakdown(horizon_lines(spark, folder, s))


def destination_drilldown(spark, folder, s=S):
    h = horizon_lines(spark, folder, s)
    return logistics.destination_drilldown(h.where(F.col("week_offset") == 0))


def shipment_line_detail(spark, folder, s=S):
    h = horizon_lines(spark, folder, s)
    return logistics.shipment_line_detail(h.where(F.col("week_offset") == 0))


def history_lines(spark, folder, s=S):
    return logistics.history_lines(_logistics_lines(spark, folder, s), s.logistics_year, s.logistics_week)


def history_kpis(spark, folder, s=S):
    return logistics.history_kpis(history_lines(spark, folder, s))


def history_drilldown(spark, folder, s=S):
    hist = logistics.history_lines(
        _logistics_lines(spark, folder, s), s.logistics_year, s.logistics_week, only_year=s.history_year
    )
    return logistics.history_drilldown(hist)


def future_lines(spark, folder, s=S):
    return logistics.future_lines(_logistics_lines(spark, folder, s), s.logistics_year, s.logistics_week)


def future_kpis(spark, folder, s=S):
    return logistics.future_kpis(future_lines(spark, folder, s))


def future_drilldown(spark, folder, s=S):
    return logistics.future_drilldown(future_lines(spark, folder, s))


# Jobs that write tables below the shared checkpoint folder

def _root(spark, family: str) -> str:
    return f"{checkpoint_root(spark)}/cargobloom/{family}"


def commercial_report(spark, folder, s=S, root=None):
    """Write every commercial report of the scope below `root` or the lasting folder of these reports; (output, rows)."""
    return reports.write_commercial_report(
        spark, lines(spark, folder), resolve_targets(spark, folder, s), s.scope(), root or _root(spark, "commercial"), s.crops, s.target_store
    )


def requested_reports(spark, folder, requests=REQUESTS):
    """Write the commercial reports of several requests, each with its own settings; (request, output, rows, scope_fob).

    All requests are computed from one aggregate of the lines. Each has outputs of its own, which a
    later run of the same request replaces.
    """
    years = sorted({y for s in requests.values() for y in s.commercial_years})
    grain = reports.commercial_grain(lines(spark, folder).where(F.col("delivery_year").isin(years)))
    found = []
    for name, s in requests.items():
        outputs = reports.commercial_reports(grain, resolve_targets(spark, folder, s), s.scope(), s.crops)
        outputs["product_trend_view"] = products.product_trend_view(outputs["product_trend"], s.trend_show, s.trend_sort)
        root, scope = _root(spark, "requests"), f"request={name}"
        written = write_outputs(spark, outputs, root, scope)
        fob = read_output(spark, root, "yoy_kpis", scope).first().fob_cur
        found += [(name, r.output, r.rows, fob) for r in written.collect()]
    return spark.createDataFrame(found, "request string, output string, rows bigint, scope_fob decimal(28,4)")


def logistics_report(spark, folder, s=S, root=None):
    """Write every logistics view of the as-of week below `root` or the lasting folder of these reports; (output, rows)."""
    return reports.write_logistics_report(
        spark, _logistics_lines(spark, folder, s), s.logistics_year, s.logistics_week, root or _root(spark, "logistics")
    )


def report_runs(spark, folder, runs=REPORT_RUNS):
    """Write report sets, one run after another, to a new store, and list its committed runs with the rows of each output."""
    store, jobs = f"{_root(spark, 'runs')}/{new_run_id()}", {"commercial_report": commercial_report, "logistics_report": logistics_report}
    roots = {name: f"{store}/{name}" for name in jobs}
    for name, s in runs:
        jobs[name](spark, folder, s, roots[name])
    return committed_runs(spark, roots)


def export_extracts(spark, folder, s=S):
    """Write the week, history, future and full product-trend extracts; (extract, rows, fob)."""
    ln = lines(spark, folder)
    extracts = {
        "week": scope_ops.week_lines(ln, s.logistics_year, s.logistics_week),
        "history": logistics.history_lines(ln, s.logistics_year, s.logistics_week, only_year=s.history_year),
        "future": logistics.future_lines(ln, s.logistics_year, s.logistics_week),
        "trend": product_trend(spark, folder, s),
    }
    return reports.export_extracts(
        spark, extracts, _root(spark, "extracts"), f"asof={s.logistics_year}-W{s.logistics_week:02d}"
    )


def save_targets(spark, folder, s=S, year=SAVED_TARGETS[0], pairs=SAVED_TARGETS[1]):
    """Save one year's complete set of targets and return all stored ones.

    They are kept in the store that the settings name, by default "saved". Reports whose settings name that store use them.
    """
    s = replace(s, target_store=s.target_store or "saved")
    target_store.save_targets(spark, _target_store(spark, folder, s.target_store), year, list(pairs), log=Tables(spark, folder).target_saves)
    return load_targets(spark, folder, s).select("year", "country", "target_pct")


def plan_targets(spark, folder, s=S, planned=PLANNED_TARGETS):
    """Save the planned targets of several years, then report each year's attainment in full from what is stored."""
    found = None
    for year, pairs in planned:
        save_targets(spark, folder, replace(s, target_store=s.target_store or "plan"), year, pairs)
    for year, _ in planned:
        of_year = replace(s, target_store=s.target_store or "plan", commercial_years=(year - 2, year - 1, year), ytd=False)
        sources = resolve_targets(spark, folder, of_year).select("country", "source")
        report = target_attainment(spark, folder, of_year).join(sources, "country", "left").select(
            F.lit(year).alias("year"), "country", "target_pct", "source", "fob_cur", "fob_prev", "ships_cur", "target_fob", "gap", "pct_done", "on_track"
        )
        found = report if found is None else found.unionByName(report)
    return found


def alert_backfill(spark, folder, s=S):
    """Alert counts per category for every as-of week 1..52 of the alert year."""
    return backfill.alert_backfill(*_alert_inputs(spark, folder, s), s.alert_year, 52, s.excluded)


def stream_order_lines(spark, folder, s=S):
    """Ingest the folder's new upload and line files as streams, then return the current lines.

    The folder has lasting sinks and checkpoints, so a later call reads only the files that came since. Once a file
    of a table was rewritten or removed, its stream starts anew with a sink of its own.
    """
    t, folder = Tables(spark, folder), folder.rstrip("/")
    run = f"{_root(spark, 'stream')}/{hashlib.sha1(folder.encode()).hexdigest()}"

    def name(table: str) -> str:
        return f"{table}-{source_version(spark, f'{run}/files/{table}', table_files(spark, f'{folder}/{table}.parquet'))}"

    paths = streaming.StreamPaths(
        # As patterns, the names match a single file as well as a folder of part files.
        lines_source=f"{folder}/{{order_lines.parquet}}", uploads_source=f"{folder}/{{upload_files.parquet}}",
        sink=f"{run}/sink", checkpoint=f"{run}/checkpoint", lines_name=name("order_lines"), uploads_name=name("upload_files"),
    )
    streaming.run_until_caught_up(streaming.start_ingestion(
        spark, paths, t.order_lines.schema, t.upload_files.schema, t.airports
    ))
    return streaming.current_lines(spark, paths)
