"""Report settings: as-of weeks, scope and display choices, with the standard ones the packaged jobs run with."""

from __future__ import annotations

from dataclasses import dataclass, replace

from cargobloom.operators.scope import Scope
from cargobloom.schema import DEFAULT_EXCLUDED_MARKETS


@dataclass(frozen=True)
class ReportSettings:
    """Parameters shared by the packaged jobs; every operator also takes them directly.

    Empty lists of customers, countries, crops or origins mean all. Targets come from the folder's log of saves, and with
    `target_store` also from what was saved under that name.
    """

    commercial_years: tuple[int, ...] = (2024, 2025, 2026)
    commercial_week: int = 40
    ytd: bool = True
    customers: tuple[str, ...] = ()
    countries: tuple[str, ...] = ()
    crops: tuple[str, ...] = ()
    trend_show: str = "out_of_trend"
    trend_sort: str = "deviation"
    alert_year: int = 2026
    alert_week: int = 40
    logistics_year: int = 2026
    logistics_week: int = 52
    history_year: int = 2025
    origins: tuple[str, ...] = ("Finca Altavista", "El Trébol")
    excluded: tuple[str, ...] = DEFAULT_EXCLUDED_MARKETS
    target_store: str = ""

    @property
    def year(self) -> int:
        """The current year of the commercial reports: the largest selected one."""
        return max(self.commercial_years)

    def scope(self) -> Scope:
        return Scope(
            years=self.commercial_years, week=self.commercial_week, ytd=self.ytd, customers=self.customers,
            countries=self.countries, excluded=self.excluded,
        )


STANDARD = ReportSettings()

#: Year and percents by country that the packaged save job stores.
SAVED_TARGETS = (2027, (("United States", 12.0), ("Mexico", 0.0), ("Japan", -5.0), ("Peru", 500.0)))

#: Targets by year that the planning job saves before it reports on both years.
PLANNED_TARGETS = (
    (2026, (("United States", 10.0), ("Mexico", 0.0), ("Germany", 8.0))),
    (2027, (("United States", 12.0), ("Japan", -5.0), ("Peru", 500.0))),
)

#: Runs of the written report sets, in order, that the run history is made from.
REPORT_RUNS = (
    ("commercial_report", replace(STANDARD, commercial_week=39)),
    ("commercial_report", STANDARD),
    ("logistics_report", STANDARD),
    ("commercial_report", STANDARD),
)

#: The commercial reports that users have asked for, by name.
REQUESTS = {
    "next_week": replace(STANDARD, commercial_week=41),
    "full_year": replace(STANDARD, ytd=False, commercial_years=(2025, 2026, 2027), countries=("United States", "Germany")),
    "account": replace(STANDARD, customers=("Valdora Bloom Holdings",), crops=("Rose", "Carnation"), trend_show="all", trend_sort="fob"),
}
