"""DuckDB statements of what the report-writing jobs return under the standard settings:
rows written per output, rows and FOB per extract, and the stored targets after a save.
They are built from the statements of the individual reports.
"""

from cargobloom.operators import commercial_sql as c
from cargobloom.operators import logistics_sql as lg
from cargobloom.operators.logistics import HORIZON_STAGES
from cargobloom.plans.settings import SAVED_TARGETS
from cargobloom.plans.settings import STANDARD as S
from cargobloom.sources.order_lines_sql import NORMALIZED_LINES_CTES


def _counts(outputs: dict[str, str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS output, CAST(COUNT(*) AS BIGINT) AS rows FROM ({sql})" for name, sql in outputs.items()
    )


COMMERCIAL_REPORT_SQL = _counts({
    "yoy_kpis": c.YOY_KPIS_SQL,
    "weekly_trend": c.WEEKLY_TREND_SQL,
    "country_year_totals": c.COUNTRY_YEAR_TOTALS_SQL,
    "country_status": c.COUNTRY_STATUS_SQL,
    "customer_country_status": c.CUSTOMER_COUNTRY_STATUS_SQL,
    "growth_focus": c.GROWTH_FOCUS_SQL,
    "top_customers_per_country": c.TOP_CUSTOMERS_PER_COUNTRY_SQL,
    "target_attainment": c.TARGET_ATTAINMENT_SQL,
    "target_summary": c.TARGET_SUMMARY_SQL,
    "cumulative_pace": c.CUMULATIVE_PACE_SQL,
    "customer_pareto": c.CUSTOMER_PARETO_SQL,
    "pareto_count": c.PARETO_COUNT_SQL,
    "top_customers": c.TOP_CUSTOMERS_SQL,
    "top_movers": c.TOP_MOVERS_SQL,
    "weekly_run_rate": c.WEEKLY_RUN_RATE_SQL,
    "new_customer_summary": c.NEW_CUSTOMER_SUMMARY_SQL,
    "new_customer_trajectory": c.NEW_CUSTOMER_TRAJECTORY_SQL,
    "product_trend": c.PRODUCT_TREND_SQL,
    "product_trend_summary": c.PRODUCT_TREND_SUMMARY_SQL,
    "seasonality_matrix": c.SEASONALITY_MATRIX_SQL,
    "seasonality_shift": c.SEASONALITY_SHIFT_SQL,
    "strongest_weeks": c.STRONGEST_WEEKS_SQL,
})


def _name(prefix: str, offset: int) -> str:
    return f"{prefix}_w{offset:+d}".replace("+0", "0")


_LY = S.logistics_year
_OFFSETS = [d for d, _ in HORIZON_STAGES]

LOGISTICS_REPORT_SQL = _counts({
    "horizon_kpis": lg.HORIZON_KPIS_SQL,
    "horizon_weekly_breakdown": lg.HORIZON_WEEKLY_BREAKDOWN_SQL,
    "destination_breakdown": lg.DESTINATION_BREAKDOWN_SQL,
    **{_name("drilldown", d): lg.destination_drilldown_sql(d) for d in _OFFSETS},
    "history_kpis": lg.HISTORY_KPIS_SQL,
    **{f"history_{y}": lg.history_drilldown_sql(y) for y in (_LY, _LY - 1)},
    "future_kpis": lg.FUTURE_KPIS_SQL,
    "future_drilldown": lg.FUTURE_DRILLDOWN_SQL,
    **{_name("lines", d): f"{lg.HORIZON_LINES_SQL} WHERE week_offset = {d}" for d in _OFFSETS},
    **{f"lines_history_{y}": f"{lg.HISTORY_LINES_SQL} WHERE delivery_year = {y}" for y in (_LY, _LY - 1)},
    "lines_future": lg.FUTURE_LINES_SQL,
})


def _extract(name: str, sql: str, money: str) -> str:
    return (f"SELECT '{name}' AS extract, CAST(COUNT(*) AS BIGINT) AS rows, "
            f"CAST(COALESCE(SUM({money}), 0) AS DECIMAL(28,4)) AS fob FROM ({sql})")


EXPORT_EXTRACTS_SQL = "\nUNION ALL\n".join([
    _extract("week", f"WITH {NORMALIZED_LINES_CTES} SELECT * FROM lines WHERE delivery_year = {_LY} "
                     f"AND delivery_week = {S.logistics_week}", "total_price"),
    _extract("history", f"{lg.HISTORY_LINES_SQL} WHERE delivery_year = {S.history_year}", "total_price"),
    _extract("future", lg.FUTURE_LINES_SQL, "total_price"),
    _extract("trend", c.PRODUCT_TREND_SQL, "fob_cur"),
])

# The example target set saved by the packaged save job: year, then (country, percent) pairs.

SAVE_TARGETS_SQL = (
    f"WITH {c.LOAD_TARGETS_CTE} SELECT CAST(year AS INTEGER) AS year, country, target_pct FROM stored "
    f"WHERE year <> {SAVED_TARGETS[0]} UNION ALL SELECT * FROM (VALUES "
    + ", ".join(f"({SAVED_TARGETS[0]}, '{k}', {v})" for k, v in SAVED_TARGETS[1]) + ")"
)
