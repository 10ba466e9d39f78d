"""Row filters over normalized order lines: weeks, markets, origins and the commercial scope."""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargobloom.functions.text import strip_ws
from cargobloom.schema import DEFAULT_EXCLUDED_MARKETS


def week_lines(lines: DataFrame, year: int, week: int) -> DataFrame:
    """All lines of one ISO week."""
    return lines.where((F.col("delivery_year") == year) & (F.col("delivery_week") == week))


def ytd_lines(lines: DataFrame, year: int, week: int) -> DataFrame:
    """Lines of one year up to and including `week`; null weeks are out, week 0 is in."""
    return lines.where((F.col("delivery_year") == year) & (F.col("delivery_week") <= week))


def origin_customer_lines(
    lines: DataFrame, origins: Sequence[str] = (), customers: Sequence[str] = ()
) -> DataFrame:
    """Lines of the chosen origins and customers; an empty list means all. Exact matches."""
    cond = F.lit(True)
    if origins:
        cond = cond & F.col("supply_source_name").isin(list(origins))
    if customers:
        cond = cond & F.col("customer_name").isin(list(customers))
    return lines.where(cond)


def market_filter(excluded: Sequence[str] = DEFAULT_EXCLUDED_MARKETS) -> Column:
    """Predicate keeping lines outside the excluded markets (exact country match)."""
    if not excluded:
        return F.lit(True)
    return ~F.col("country").isin(list(excluded))


def exclude_markets(lines: DataFrame, excluded: Sequence[str] = DEFAULT_EXCLUDED_MARKETS) -> DataFrame:
    """Drop lines of the excluded markets; "Unknown" stays."""
    return lines.where(market_filter(excluded))


@dataclass(frozen=True)
class Scope:
    """The commercial scope: selected years, optional customer and country lists,
    excluded markets, and the year-to-date cap at the as-of week."""

    years: tuple[int, ...]
    week: int
    ytd: bool = True
    customers: tuple[str, ...] = ()
    countries: tuple[str, ...] = ()
    excluded: tuple[str, ...] = field(default=DEFAULT_EXCLUDED_MARKETS)

    @property
    def current_year(self) -> int:
        return max(self.years)

    @property
    def prev_year(self) -> int:
        return self.current_year - 1

    def predicate(self) -> Column:
        cond = F.col("delivery_year").isin(list(self.years)) & market_filter(self.excluded)
        if self.customers:
            cond = cond & F.col("customer_name").isin(list(self.customers))
        if self.countries:
            cond = cond & F.col("country").isin(list(self.countries))
        if self.ytd:
            cond = cond & (F.col("delivery_week") <= self.week)
        return cond


def default_years(lines: DataFrame, n: int = 3) -> tuple[int, ...]:
    """The n largest distinct delivery years present (a tiny aggregate brought to the driver)."""
    rows = (
        lines.where(F.col("delivery_year").isNotNull())
        .groupBy("delivery_year").agg(F.lit(1))
        .orderBy(F.desc("delivery_year")).limit(n)
        .collect()
    )
    return tuple(sorted(r[0] for r in rows))


def commercial_scope(lines: DataFrame, scope: Scope) -> DataFrame:
    """Lines inside the scope. In YTD mode every year is capped at the as-of week."""
    return lines.where(scope.predicate())


def trimmed_crop() -> Column:
    return strip_ws(F.col("crop_name"))


def crop_lines(scoped: DataFrame, crops: Sequence[str] = ()) -> DataFrame:
    """Scoped lines naming a crop, crop trimmed; an optional exact crop list."""
    out = scoped.withColumn("crop_name", trimmed_crop()).where(F.col("crop_name") != "")
    if crops:
        out = out.where(F.col("crop_name").isin(list(crops)))
    return out
