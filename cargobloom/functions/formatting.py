"""Display formatting of report columns, as an optional step before writing an extract."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DASH = "—"


def _money(c: Column, decimals: int) -> Column:
    return F.concat(F.lit("$ "), F.format_number(c.cast("decimal(38,4)"), decimals))


def format_value(c: Column, kind: str) -> Column:
    """Text of one value.

    money: "$ 1,235"; money2: "$ 1,234.50"; money_or_dash: money, or a dash for 0 or no value;
    count: "1,234" (truncated toward zero); pct: "+12.3%" or a dash; pct_plain: "12.3%";
    delta: "▲ $ 1,235" / "▼ $ 1,235"; week: "W5".
    """
    if kind == "money":
        return _money(c, 0)
    if kind == "money2":
        return _money(c, 2)
    if kind == "money_or_dash":
        return F.when(F.coalesce(c, F.lit(0)) == 0, DASH).otherwise(_money(c, 0))
    if kind == "count":
        return F.format_number(c.cast("bigint"), 0)
    if kind == "pct":
        return F.when(c.isNull(), DASH).otherwise(F.format_string("%+.1f%%", F.bround(c.cast("double"), 1)))
    if kind == "pct_plain":
        return F.format_string("%.1f%%", F.bround(c.cast("double"), 1))
    if kind == "delta":
        arrow = F.when(c >= 0, "▲ $ ").otherwise("▼ $ ")
        return F.concat(arrow, F.format_number(F.abs(c).cast("decimal(38,4)"), 0))
    if kind == "week":
        return F.concat(F.lit("W"), c.cast("int").cast("string"))
    raise ValueError(f"unknown format {kind!r}")


def title_header(name: str) -> str:
    """"total_price" -> "Total Price"."""
    return name.replace("_", " ").title()


def format_report(df: DataFrame, formats: dict[str, str], title_headers: bool = True) -> DataFrame:
    """Format the named columns as text and optionally title-case every header."""
    out = df.withColumns({c: format_value(F.col(c), kind) for c, kind in formats.items()})
    if title_headers:
        out = out.withColumnsRenamed({c: title_header(c) for c in out.columns})
    return out
